"""Summary statistics (count, mean and variance) that can be stored, weighted and merged."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column

from epitally.functions import aggregates
from epitally.functions.expressions import named_columns


class Moments(NamedTuple):
    """SQL expressions for the count, mean and population variance of a set of values.

    Merging summaries gives the same mean and standard deviation as aggregating the raw values.
    This lets a job pre-aggregate before a join and update stored results incrementally.
    ``mean`` is null if and only if ``n`` is 0.
    """

    n: str
    mean: str
    variance: str

    @classmethod
    def of(cls, expr: str) -> Moments:
        """Build aggregate expressions that summarise the group's non-null values."""
        return cls(
            f"count({expr})",
            aggregates.mean(expr),
            aggregates.population_variance(expr),
        )

    @classmethod
    def from_columns(cls, prefix: str) -> Moments:
        """Reference the summary columns produced by ``to_columns(prefix)``."""
        return cls(*(f"{prefix}_{field}" for field in cls._fields))

    @classmethod
    def schema(cls, prefix: str) -> str:
        """Return the DDL for the summary columns, for use in a table schema."""
        return "{} BIGINT, {} DOUBLE, {} DOUBLE".format(*cls.from_columns(prefix))

    def to_columns(self, prefix: str) -> list[Column]:
        """Return the columns ``<prefix>_n``, ``<prefix>_mean`` and ``<prefix>_variance``."""
        return named_columns(**dict(zip(self.from_columns(prefix), self)))

    def repeated(self, weight: str) -> Moments:
        """Return the summary with each value counted ``weight`` times (must be at least 1)."""
        return self._replace(n=f"({self.n} * {weight})")

    def pooled(self) -> Moments:
        """Build aggregate expressions that merge the group's summaries.

        The between-group sum of squares is the sum of ``n * (x - mean)^2``. Raw sums of squares
        suffer from catastrophic cancellation when the means are close, so it is computed as
        ``S(n * x, x) - mean * S(n, x)``, where ``S`` is the sum of products of deviations.
        Spark computes ``S`` in a single, numerically stable pass.
        """
        n, x = self.n, self.mean
        is_constant = aggregates.is_constant(x)
        mean = f"if({is_constant}, min({x}), try_divide(sum({n} * {x}), sum({n})))"
        ss_between = f"regr_sxy({n} * {x}, {x}) - {mean} * regr_sxy({n}, {x})"
        ss_total = f"sum({n} * {self.variance}) + if({is_constant}, 0D, greatest({ss_between}, 0D))"
        return Moments(f"sum({n})", mean, f"try_divide({ss_total}, sum({n}))")

    @property
    def sample_std(self) -> str:
        """The sample standard deviation, or null for fewer than two values."""
        return f"if({self.n} > 1, sqrt({self.variance} * try_divide({self.n}, {self.n} - 1)), NULL)"
