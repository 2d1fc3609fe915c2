"""Removal of boilerplate lines shared by many sites, using only built-in DataFrame functions.

Cookie notices, licence lines and the like are detected by distinct site count, not raw frequency.
Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.llm.documents import row_key, text_or_empty
from chattally.llm.tasks import materialize_compressed, temporary_compressed_tables
from chattally.operators.skew import salted_join

MIN_SITES = 5
PRECISION = 12

# Estimates beyond this many standard errors, plus one site, from the threshold need no exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    precision: int = PRECISION,
    report: bool = False,
) -> DataFrame:
    """Remove lines that occur on ``min_sites`` or more sites, keeping every row of ``docs``.

    Sites are counted per line hash with a HyperLogLog sketch of ``2**precision`` registers.
    Sketches merge before the shuffle, so a line on millions of pages costs one sketch per task.
    An exact distinct count runs only for lines whose estimate is too close to ``min_sites``.

    With ``keep_first``, a line is kept in the document with the smallest id, preserving one copy of
    a text mirrored on many sites. ``report`` adds or replaces the columns ``n_lines`` and
    ``n_removed``.

    Blank lines and line order are preserved. Null sites are not counted, but their documents are
    still cleaned. Duplicate rows and lines do not affect site counts. Null text stays null and has
    no lines, and a text whose lines are all removed becomes empty.
    """
    with temporary_compressed_tables(docs.sparkSession, "lines") as store:
        lines = store(_explode_lines(docs, site))
        candidates = store(
            _estimate_site_counts(lines, precision).filter(
                _is_boilerplate_candidate(min_sites, precision)
            )
        )
        boilerplate = store(
            _confirm_boilerplate(candidates, lines, min_sites, precision)
        )
        matches = salted_join(
            lines.drop("site"), boilerplate, "line", max_keys=boilerplate.count()
        )
        if keep_first:
            matches = matches.filter(
                ~F.col("key.doc_id").eqNullSafe(F.col("first_doc_id"))
            )
        removals = matches.groupBy("key").agg(F.collect_set("line_no").alias("cuts"))
        return _remove_lines(
            docs, materialize_compressed(removals, "line-cuts"), report
        )


def line_sketches(
    docs: DataFrame, site: str = "source", precision: int = PRECISION
) -> DataFrame:
    """Return each ``line`` hash with its ``sites`` sketch and smallest id, ``first_doc_id``."""
    return _build_site_sketches(_explode_lines(docs, site), precision)


def merge_line_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the :func:`line_sketches` of several crawls without rescanning their texts."""
    lines = reduce(DataFrame.unionByName, sketches).groupBy("line")
    return lines.agg(
        F.hll_union_agg("sites").alias("sites"),
        F.min("first_doc_id").alias("first_doc_id"),
    )


def _split(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one row per non-blank line, with the line trimmed and hashed."""
    pages = docs.select(
        row_key().alias("key"),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        _split(text_or_empty()).alias("lines"),
    )
    lines = pages.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    ).drop("lines")
    trimmed = F.btrim("line", F.lit(" \t\r"))
    return lines.filter(F.col("line").rlike(r"[^ \t\r]")).withColumn(
        "line", F.unhex(F.md5(trimmed))
    )


def _build_site_sketches(lines: DataFrame, precision: int) -> DataFrame:
    return lines.groupBy("line").agg(
        F.hll_sketch_agg("site", precision).alias("sites"),
        F.min("key.doc_id").alias("first_doc_id"),
    )


def _estimate_site_counts(lines: DataFrame, precision: int) -> DataFrame:
    return _build_site_sketches(lines, precision).withColumn(
        "sites", F.hll_sketch_estimate("sites")
    )


def _error_margin(min_sites: int, precision: int) -> float:
    return 1 + _STANDARD_ERRORS * min_sites * 1.04 / math.sqrt(2**precision)


def _is_boilerplate_candidate(min_sites: int, precision: int) -> Column:
    return F.col("sites") >= min_sites - _error_margin(min_sites, precision)


def _confirm_boilerplate(
    candidates: DataFrame, lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    is_above_margin = F.col("sites") > min_sites + _error_margin(min_sites, precision)
    borderline = candidates.filter(~is_above_margin).drop("sites")
    confirmed = (
        salted_join(lines, borderline, "line", max_keys=borderline.count())
        .groupBy("line", "first_doc_id")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(confirmed).drop("sites")


def _remove_lines(docs: DataFrame, removals: DataFrame, report: bool) -> DataFrame:
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    rows = rows.join(removals.hint("shuffle_hash"), "key", "left")
    rows = rows.select("row", "cuts", _split(text_or_empty("row.text")).alias("lines"))
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cuts")
    kept_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
    )
    cleaned = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(kept_text)
    row = F.col("row").withField("text", cleaned)
    if report:
        row = row.withField("n_lines", F.size("lines"))
        row = row.withField("n_removed", F.coalesce(F.array_size("cuts"), F.lit(0)))
    return rows.select(F.inline(F.array(row)))
