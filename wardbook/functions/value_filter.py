"""Value filters used in report definitions: '0..20', '100..', '..5', a number or a literal answer."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from wardbook.functions.columns import ColumnLike, any_of, as_column, as_list

_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"
_RANGE_PATTERN = re.compile(rf"({_NUMBER_PATTERN})?\s*\.\.\s*({_NUMBER_PATTERN})?")


@dataclass(frozen=True)
class ValueFilter:
    """A filter of inclusive ranges and literals. A value passes if it matches any of them."""

    ranges: tuple[tuple[float, float], ...]
    literals: tuple[str, ...]

    @classmethod
    def parse(cls, specs: Sequence[str]) -> ValueFilter:
        ranges, literals = [], []
        for spec in as_list(specs):
            if bounds := _RANGE_PATTERN.fullmatch(spec.strip()):
                low = float(bounds[1] or -math.inf)
                high = float(bounds[2] or math.inf)
                if low > high:
                    raise ValueError(f"the range {spec!r} is reversed")
                ranges.append((low, high))
            else:
                literals.append(spec)
                if re.fullmatch(_NUMBER_PATTERN, spec.strip()):
                    ranges.append((float(spec), float(spec)))
        return cls(tuple(ranges), tuple(literals))

    def in_range(self, value: ColumnLike) -> Column:
        return any_of(as_column(value).between(low, high) for low, high in self.ranges)
