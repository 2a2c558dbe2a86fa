"""Repartition rows to match the output files of a table partitioned by year."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.cleaning import FIRST_YEAR, LAST_YEAR
from reviewlake.operators.joins import ROWS_PER_SALT_BUCKET

FILE_ID = "_file"
ROWS_PER_FILE = 200_000


class YearFilePartitioner:
    """Allocate output files to each year by row count, with one task per file.

    Aggregations, windows and joins whose keys include ``FILE_ID`` reuse this partitioning, so they
    share one shuffle with the write. Null and out-of-range years are treated as a single group.

    The constructor scans the input once, using the ``size`` aggregate to count rows per year.
    """

    def __init__(self, rows: DataFrame, year: Column, size: Column | None = None):
        self._slot = F.when(
            year.between(FIRST_YEAR, LAST_YEAR), year - FIRST_YEAR + 1
        ).otherwise(0)
        row_counts = dict(
            rows.groupBy(self._slot)
            .agg(F.count("*") if size is None else size)
            .collect()
        )
        target_tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
        rows_per_file = min(
            max(sum(row_counts.values()) / target_tasks, ROWS_PER_SALT_BUCKET),
            ROWS_PER_FILE,
        )
        year_indices = range(LAST_YEAR - FIRST_YEAR + 2)
        self._counts = [
            ceil(row_counts.get(index, 0) / rows_per_file) for index in year_indices
        ]

    def assign(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Assign each row a ``FILE_ID``. Rows with the same year and ``salt`` get the same ID."""
        first_file_id = self._by_year(accumulate(self._counts, initial=0))
        num_files = self._by_year(max(count, 1) for count in self._counts)
        return rows.withColumn(
            FILE_ID, F.zeroifnull(first_file_id + F.pmod(salt, num_files)).cast("int")
        )

    def gather(self, assigned_rows: DataFrame) -> DataFrame:
        """Repartition by ``FILE_ID``, with one partition per output file."""
        return assigned_rows.repartitionById(max(sum(self._counts), 1), FILE_ID)

    def _by_year(self, values: Iterable[int]) -> Column:
        return F.get(
            F.expr(f"array({', '.join(map(str, values))})"), self._slot.cast("int")
        )
