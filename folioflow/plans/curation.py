"""Curation: raw holdings text to the enriched holdings table.

Stages, in order:

1. keep rows with no null column and a client id of at least 4 stored characters;
2. remove exact duplicates over all eleven texts (the only large shuffle);
3. type and recode the survivors (rows that fail typing are quarantined, or
   abort the job with ``on_error='fail'``);
4. inner-join the asset, risk-profile and segment catalogs.

The shuffle comes first, so that typing, the costliest step, reads each distinct
row once and runs in as many tasks as the rows need, however few parts the input
files have.  It puts rows in ranges of their date texts, so holdings can be stored
by snapshot date without another shuffle.  The quarantine of failing rows is a separate pass.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from folioflow.operators.cleaning import (
    all_present,
    each_text_together,
    enforce_typing,
    long_enough,
    type_rows,
    type_valid_rows,
    typing_reason_rows,
)
from folioflow.functions import read_int, valid_date
from folioflow.operators.enrich import enrich, has_all_codes, prepared_catalogs
from folioflow.rules import HOLDINGS_COLUMNS, RAW_COLUMNS, CurationRules
from folioflow.sources.tables import Catalogs, Inputs, PreparedCatalogs

# Snapshot dates looked up at a time when the newest ones are searched.
_DATES_AT_ONCE = 16


class Curation:
    """Lazy plans of one curation run over a raw history and its catalogs."""

    def __init__(
        self,
        raw: DataFrame,
        catalogs: Catalogs,
        on_error: str = "fail",
        rules: CurationRules | None = None,
    ):
        if on_error not in ("fail", "drop"):
            raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
        self.raw = raw.select(*RAW_COLUMNS)
        self.on_error = on_error
        self.rules = rules or CurationRules()
        self._catalogs = catalogs

    @classmethod
    def of(cls, inputs: Inputs, on_error: str = "fail", rules: CurationRules | None = None) -> "Curation":
        return cls(inputs.raw, inputs.catalogs, on_error=on_error, rules=rules)

    @cached_property
    def catalogs(self) -> PreparedCatalogs:
        """Catalogs keyed for the joins, each broadcast when proven small."""
        return prepared_catalogs(self._catalogs, self.rules.broadcast_max_rows)

    # -- stage 1 -----------------------------------------------------------
    @property
    def complete_condition(self) -> Column:
        return all_present(self.rules.required_columns)

    @property
    def long_id_condition(self) -> Column:
        return long_enough("client_id", self.rules.min_client_id_length)

    @property
    def complete(self) -> DataFrame:
        """Raw rows with no null column."""
        return self.raw.where(self.complete_condition)

    @property
    def kept(self) -> DataFrame:
        """Complete raw rows with a long enough client id, copies included."""
        return self.raw.where(self.complete_condition & self.long_id_condition)

    # -- stage 2 -----------------------------------------------------------
    @property
    def distinct_raw(self) -> DataFrame:
        """One row per distinct eleven-text combination among kept rows.

        The texts are compared as one value: a row is hashed and copied whole, not text by text.
        """
        rows = self.kept.select(F.struct(*RAW_COLUMNS).alias("_row"))
        return each_text_together(rows, ["_row"], within=self.raw).distinct().select("_row.*")

    # -- stage 3 -----------------------------------------------------------
    @property
    def typable(self) -> DataFrame:
        """Kept raw rows that type (or, with on_error='fail', all of them, raising on the first bad one)."""
        return enforce_typing(self.kept, self.rules, self.on_error)

    @property
    def quarantine(self) -> DataFrame:
        """Distinct kept raw rows that fail typing, with the reason."""
        bad = typing_reason_rows(self.kept, self.rules).where(F.col("reason").isNotNull())
        return bad.distinct()

    @property
    def typed(self) -> DataFrame:
        """Distinct typed, recoded rows before the catalog joins."""
        return type_valid_rows(self.distinct_raw, self.rules, self.on_error)

    def arrivals(self, delivered: DataFrame) -> DataFrame:
        """The curated holdings of delivered rows (raw columns and ``arrived_at``), with ``arrived_on``.

        Of equal raw rows the one that arrived first counts, so a second delivery adds nothing.
        """
        rows = delivered.where(self.complete_condition & self.long_id_condition)
        typable = enforce_typing(rows.select(*RAW_COLUMNS, "arrived_at"), self.rules, self.on_error)
        first = typable.groupBy(*RAW_COLUMNS).agg(F.min("arrived_at").cast("date").alias("arrived_on"))
        return enrich(type_rows(first, self.rules, ("arrived_on",)), self.catalogs).select(*HOLDINGS_COLUMNS, "arrived_on")

    # -- stage 4 -----------------------------------------------------------
    @property
    def holdings(self) -> DataFrame:
        """The curated holdings, one row per joined result, columns in table order."""
        return enrich(self.typed, self.catalogs).select(*HOLDINGS_COLUMNS)

    @property
    def holdings_by_date(self) -> DataFrame:
        """The curated holdings with each snapshot date in few partitions, ready to be stored by date.

        Removing duplicates leaves them so, unless a catalog is too large to be broadcast.
        """
        return self.holdings if self.catalogs.broadcast else self.holdings.hint("rebalance", "snapshot_date")

    # -- single dates --------------------------------------------------------
    @cached_property
    def _date_texts(self) -> DataFrame:
        """Every real date that the history names, with the texts its three parts are written in."""
        parts = ("ingestion_year", "ingestion_month", "ingestion_day")
        # The count is used, or Catalyst would drop this grouping and read the date of every row.
        written = self.raw.groupBy(*parts).agg(F.count(F.lit(1)).alias("n")).where(all_present(parts) & (F.col("n") > 0))
        dated = written.select(*parts, valid_date(*(read_int(c) for c in parts)).alias("snapshot_date"))
        return dated.where(F.col("snapshot_date").isNotNull()).groupBy("snapshot_date").agg(
            *(F.collect_set(c).alias(c) for c in parts)
        )

    def _on(self, dates: list[Row]) -> "Curation":
        """This curation over only the raw rows that can land on one of the dates.

        The texts of the dates are compared as they are, so the filter reaches the scan.
        """
        texts = [{t for d in dates for t in d[c]} for c in ("ingestion_year", "ingestion_month", "ingestion_day")]
        columns = ("ingestion_year", "ingestion_month", "ingestion_day")
        wanted = reduce(lambda a, b: a & b, [F.col(c).isin(*sorted(t)) for c, t in zip(columns, texts, strict=True)])
        narrowed = Curation(self.raw.where(wanted), self._catalogs, on_error=self.on_error, rules=self.rules)
        narrowed.__dict__["catalogs"] = self.catalogs
        return narrowed

    def newest_dates(self, n: int) -> list[Row]:
        """The ``n`` newest snapshot dates of the curated holdings, newest first, with their texts.

        The history's date texts are grouped first, which reads three columns.  Then rows are
        typed and matched for one date at a time, from the newest down, until enough dates
        have a row that survives.  With ``on_error='fail'`` only those rows can raise.
        """
        found: list[Row] = []
        older = self._date_texts
        while True:
            # A few dates at a time: most often the first ones have rows that survive.
            candidates = older.orderBy(F.col("snapshot_date").desc()).limit(_DATES_AT_ONCE).collect()
            for date in candidates:
                part = self._on([date])
                survivors = has_all_codes(type_rows(part.typable, self.rules), self.catalogs)
                if not survivors.where(F.col("snapshot_date") == F.lit(date["snapshot_date"])).isEmpty():
                    found.append(date)
                    if len(found) == n:
                        return found
            if len(candidates) < _DATES_AT_ONCE:
                return found
            older = self._date_texts.where(F.col("snapshot_date") < F.lit(candidates[-1]["snapshot_date"]))

    @cached_property
    def latest_date(self) -> Column:
        """The greatest snapshot date of the curated holdings, null if there are none."""
        newest = self.newest_dates(1)
        return F.lit(newest[0]["snapshot_date"] if newest else None).cast("date")

    def newest_holdings(self, n: int = 1) -> tuple[DataFrame, list[Column]]:
        """The curated holdings of the ``n`` newest snapshot dates, and those dates (null where missing).

        Only raw rows of these dates are deduplicated and typed.
        """
        newest = self.newest_dates(n)
        dates = [d["snapshot_date"] for d in newest]
        rows = (self._on(newest) if newest else self).holdings.where(F.col("snapshot_date").isin(*dates) if dates else F.lit(False))
        return rows, [F.lit(d).cast("date") for d in dates + [None] * (n - len(dates))]


def curate(raw: DataFrame, catalogs: Catalogs, on_error: str = "fail", rules: CurationRules | None = None) -> DataFrame:
    """The curated holdings table of a raw history (see :class:`Curation`)."""
    return Curation(raw, catalogs, on_error=on_error, rules=rules).holdings
