-- Live drug orders with their missing fields filled in.
SELECT order_id,
       coalesce(drug.dose_units, CASE
           WHEN drug.form = 'Ayurvedic' THEN 'Teaspoon'
           WHEN drug.form IN ('Capsule', 'Tablet') THEN drug.form || '(s)'
           WHEN drug.form = 'Drops' THEN 'Drop'
           WHEN drug.form IN ('Food Supplement', 'Granule', 'Pessary') THEN 'Unit(s)'
           WHEN drug.form IN ('Inhaler', 'Spray') THEN 'Puff(s)'
           WHEN drug.form IN ('Injection', 'Powder') THEN 'mg'
           WHEN drug.form IN ('Liquid', 'Solution', 'Syrup') THEN 'ml' END) AS dose_units,
       coalesce(drug.route, CASE
           WHEN drug.form IN ('Ayurvedic', 'Capsule', 'Food Supplement', 'Granule', 'Liquid', 'Syrup', 'Tablet')
               THEN 'Oral'
           WHEN drug.form IN ('Cream', 'Drops', 'Gel', 'Jelly', 'Lotion', 'Ointment', 'Powder', 'Solution')
               THEN 'Topical'
           WHEN drug.form = 'Inhaler' THEN 'Inhalation'
           WHEN drug.form = 'Injection' THEN 'Intravenous'
           WHEN drug.form = 'Pessary' THEN 'Per Vaginal'
           WHEN drug.form = 'Spray' THEN 'Nasal' END) AS route,
       coalesce(drug.duration_unit, CASE
           WHEN drug.doses_per_day <= 1 / 30 THEN 'Month(s)'
           WHEN drug.doses_per_day <= 1 / 7 THEN 'Week(s)' ELSE 'Day(s)' END) AS duration_unit,
       coalesce(drug.instructions, 'As directed') AS instructions
FROM clinical_orders WHERE NOT voided AND order_type = 'Drug Order'
