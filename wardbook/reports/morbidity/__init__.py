"""Morbidity reports based on patient diagnoses."""
