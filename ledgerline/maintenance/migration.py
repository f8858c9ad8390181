"""Move a table to a new schema by one plan that is checked before anything is read or written."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Migration:
    """What becomes of a table's columns. All names are the present ones; columns not named stay as they are.

    ``drop`` maps a column to the condition under which nothing is lost without it, None for any row.
    ``convert`` maps a column to its new value, which must not be NULL where the old one isn't. ``max_length``
    is the most characters a text may have, spaces included. ``rename`` gives new names.
    """

    drop: dict[str, Column | None] = field(default_factory=dict)
    convert: dict[str, Column] = field(default_factory=dict)
    max_length: dict[str, int] = field(default_factory=dict)
    rename: dict[str, str] = field(default_factory=dict)

    def new_names(self, columns: list[str]) -> dict[str, str]:
        """New name of each column that stays. Raises ValueError if the plan doesn't fit the columns."""
        named = {*self.drop, *self.convert, *self.max_length, *self.rename}
        if missing := sorted(named - set(columns)):
            raise ValueError(f"the table has no column {', '.join(missing)}")
        if both := sorted(set(self.drop) & {*self.convert, *self.max_length, *self.rename}):
            raise ValueError(f"dropped and changed at once: {', '.join(both)}")
        names = {c: self.rename.get(c, c) for c in columns if c not in self.drop}
        if repeated := sorted(n for n, times in Counter(map(str.lower, names.values())).items() if times > 1):
            raise ValueError(f"two columns would be called {', '.join(repeated)}")
        return names

    def apply(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The migrated rows, and the rows that don't fit, unchanged but for ``reasons``, the list of all their faults.

        Every row is in one of the two. Both come from one lazy plan.
        """
        names = self.new_names(df.columns)
        faults = {f"{c} is not redundant": ~F.coalesce(free, F.lit(False)) for c, free in self.drop.items() if free is not None}
        faults |= {f"{c} does not convert": F.col(c).isNotNull() & new.isNull() for c, new in self.convert.items()}
        faults |= {f"{c} is longer than {most}": F.length(c) > most for c, most in self.max_length.items()}
        reasons = F.array_compact(F.array(*[F.when(hit, reason) for reason, hit in faults.items()]).cast("array<string>"))
        marked = df.withColumn("reasons", reasons)
        fits = marked.filter(F.size("reasons") == 0)
        return fits.select(*[self.convert.get(c, F.col(c)).alias(n) for c, n in names.items()]), marked.filter(F.size("reasons") > 0)
