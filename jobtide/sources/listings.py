"""Stored listing pages: crawl scope, record extraction and the card-board page cutoff.

Pages are filtered on their URL (pushed to the Parquet scan where possible)
and pruned to the four needed columns before any HTML is parsed. Parsing
runs in ``mapInArrow``, a few pages at a time, with the standard-library parser in
:mod:`jobtide.sources.markup`; it yields one row per page carrying its
record count and records, so the paging rule can see empty pages before the
records are unnested.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import rules
from jobtide.schemas import RECORD_FIELDS

LISTING = T.StructType([
    T.StructField("ordinal", T.LongType(), False),
    T.StructField("source_job_id", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("job_url", T.StringType(), True),
])

# Page fields carried through parsing, then the parse result.
PAGE_FIELDS = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), True),
    T.StructField("scraped_at", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("functional_area_id", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("page", T.LongType(), True),
    T.StructField("failed", T.BooleanType(), True),
])
PARSED_PAGE = T.StructType(list(PAGE_FIELDS.fields) + [
    T.StructField("listings", T.LongType(), True),
    T.StructField("records", T.ArrayType(LISTING, False), True),
])


# Pages whose texts and records a task holds as Python objects at once.
PAGES_AT_ONCE = 64


def table_url_prefix(host: str = rules.TABLE_BOARD_HOST) -> str:
    return f"{host}{rules.TABLE_BOARD_LISTING_PATH}?FA="


def card_url_regex(host: str = rules.CARD_BOARD_HOST, categories=None, canonical_page=False) -> str:
    cats = "|".join(re.escape(c) for c in categories) if categories else r"[^/?#]+"
    page = r"[1-9][0-9]*" if canonical_page else r"[0-9]+"
    return rf"^{re.escape(host + rules.CARD_BOARD_LISTING_PATH)}/({cats})\?page=({page})\z"


def _table_area(url: Column, host: str) -> Column:
    return F.regexp_extract(url, rf"^{re.escape(table_url_prefix(host))}([^&#]*)", 1)


def table_scope_regex(host: str = rules.TABLE_BOARD_HOST, areas=rules.FUNCTIONAL_AREAS) -> str:
    return rf"^{re.escape(table_url_prefix(host))}({'|'.join(map(re.escape, areas))})\z"


def in_scope(url: Column, table_host: str = rules.TABLE_BOARD_HOST,
             card_host: str = rules.CARD_BOARD_HOST, areas=rules.FUNCTIONAL_AREAS,
             categories=rules.CATEGORIES) -> Column:
    """True for URLs inside the crawl scope: an in-scope area or category page.

    Matching is exact and case-sensitive; a card page number is a positive
    decimal integer without leading zeros.
    """
    return (url.rlike(table_scope_regex(table_host, areas))
            | url.rlike(card_url_regex(card_host, categories, canonical_page=True)))


def select_listing_pages(pages: DataFrame, table_host: str = rules.TABLE_BOARD_HOST,
                         card_host: str = rules.CARD_BOARD_HOST,
                         areas=rules.FUNCTIONAL_AREAS, categories=rules.CATEGORIES) -> DataFrame:
    """Pages inside the crawl scope, tagged with board, area or category and page number.

    Failed pages (NULL html) are kept. The HTML column is never read.
    """
    url = F.col("url")
    area = F.regexp_extract(url, table_scope_regex(table_host, areas), 1)
    card_re = card_url_regex(card_host, categories, canonical_page=True)
    category = F.regexp_extract(url, card_re, 1)
    page = F.regexp_extract(url, card_re, 2)
    return (pages.filter(in_scope(url, table_host, card_host, areas, categories))
            .select(
                "page_id",
                F.when(area != "", F.lit(rules.TABLE_BOARD)).otherwise(F.lit(rules.CARD_BOARD)).alias("source"),
                F.when(area != "", area).alias("functional_area_id"),
                F.when(area == "", category).alias("category"),
                F.when(area != "", F.lit(1)).otherwise(page.try_cast("long")).cast("long").alias("page"),
                "scraped_at"))


def _parse_batches(table_host: str, card_host: str):
    from jobtide.sources import markup

    listing_type = pa.struct([
        pa.field("ordinal", pa.int64(), False),
        pa.field("source_job_id", pa.string()),
        pa.field("title", pa.string()),
        pa.field("company", pa.string()),
        pa.field("location", pa.string()),
        pa.field("job_url", pa.string()),
    ])
    records_type = pa.list_(pa.field("element", listing_type, False))
    passthrough = [f.name for f in PAGE_FIELDS.fields]

    def run(batches):
        for batch in (whole.slice(start, PAGES_AT_ONCE) for whole in batches
                      for start in range(0, whole.num_rows, PAGES_AT_ONCE)):
            layouts = batch.column("layout").to_pylist()
            htmls = batch.column("html").to_pylist()
            counts, records = [], []
            for layout, html in zip(layouts, htmls):
                if html is None:
                    counts.append(None)
                    records.append(None)
                    continue
                if layout == "table":
                    rows = [{"ordinal": o, "source_job_id": i, "title": t, "company": c,
                             "location": None, "job_url": u}
                            for o, i, t, c, u in markup.table_rows(html, table_host)]
                else:
                    rows = [{"ordinal": o, "source_job_id": i, "title": t, "company": "",
                             "location": loc, "job_url": u}
                            for o, i, t, loc, u in markup.card_rows(html, card_host)]
                counts.append(len(rows))
                records.append(rows)
            arrays = [batch.column(name) for name in passthrough]
            arrays += [pa.array(counts, pa.int64()), pa.array(records, records_type)]
            yield pa.RecordBatch.from_arrays(arrays, names=passthrough + ["listings", "records"])

    return run


def parse_pages(pages: DataFrame, table_host: str = rules.TABLE_BOARD_HOST,
                card_host: str = rules.CARD_BOARD_HOST) -> DataFrame:
    """One row per table- or card-layout page: page fields, ``listings`` and ``records``.

    ``listings`` and ``records`` are NULL for a failed fetch. Other URLs are
    dropped before parsing. The table board's area and the card board's
    category and page number come from the URL. Page fields pass through the
    Arrow function, so the pages are scanned once and never joined back.
    """
    url = F.col("url")
    card_re = card_url_regex(card_host)
    is_table = url.startswith(table_url_prefix(table_host))
    framed = pages.filter(is_table | url.rlike(card_re)).select(
        F.col("page_id").cast("long").alias("page_id"), "url", "scraped_at",
        F.when(is_table, F.lit(rules.TABLE_BOARD)).otherwise(F.lit(rules.CARD_BOARD)).alias("source"),
        F.when(is_table, _table_area(url, table_host)).alias("functional_area_id"),
        F.when(~is_table, F.regexp_extract(url, card_re, 1)).alias("category"),
        F.when(is_table, F.lit(1).cast("long"))
         .otherwise(F.regexp_extract(url, card_re, 2).try_cast("long")).alias("page"),
        F.col("html").isNull().alias("failed"),
        F.when(is_table, F.lit("table")).otherwise(F.lit("card")).alias("layout"),
        "html",
    )
    return framed.mapInArrow(_parse_batches(table_host, card_host), PARSED_PAGE)


def unnest_listings(parsed: DataFrame) -> DataFrame:
    """One row per extracted record, in page order, with the raw record columns."""
    return (parsed.select("page_id", "source", "functional_area_id", "category", "scraped_at",
                          F.explode("records").alias("r"))
            .select("page_id", F.col("r.ordinal").alias("ordinal"),
                    "source", F.col("r.source_job_id").alias("source_job_id"),
                    F.col("r.title").alias("title"), F.col("r.company").alias("company"),
                    F.col("r.location").alias("location"), F.col("r.job_url").alias("job_url"),
                    "category", "functional_area_id", "scraped_at"))


def extract_table_listings(pages: DataFrame, host: str = rules.TABLE_BOARD_HOST) -> DataFrame:
    """Records of every stored table-board listing page (any area), failed pages skipped."""
    table_pages = pages.filter(F.col("url").startswith(table_url_prefix(host)) & F.col("html").isNotNull())
    return unnest_listings(parse_pages(table_pages, table_host=host)).drop("ordinal")


def extract_card_listings(pages: DataFrame, host: str = rules.CARD_BOARD_HOST) -> DataFrame:
    """Records of every stored card-board category page (any category or page), failed pages skipped."""
    card_pages = pages.filter(F.col("url").rlike(card_url_regex(host)) & F.col("html").isNotNull())
    return unnest_listings(parse_pages(card_pages, card_host=host)).drop("ordinal")


def mark_landed(parsed: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Add ``landed``: whether the card board's paging rule keeps each parsed, in-scope page.

    Per (scrape run, category), among pages 1..max_pages: ``e`` is the first
    page without listings and ``f`` the first failed page. A failure before
    any empty page discards the whole group; otherwise pages 1..max_pages
    before ``e`` are kept. Table-board pages pass through untouched. Groups
    are one run's pages of one category, a handful of rows, so the window's
    shuffle is spread over runs.
    """
    card = F.col("source") == F.lit(rules.CARD_BOARD)
    in_range = (F.col("page") >= 1) & (F.col("page") <= max_pages)
    group = Window.partitionBy("source", "scraped_at", "category")
    e = F.min(F.when(card & in_range & ~F.col("failed") & (F.col("listings") == 0), F.col("page"))).over(group)
    f = F.min(F.when(card & in_range & F.col("failed"), F.col("page"))).over(group)
    marked = parsed.withColumn("_e", e).withColumn("_f", f)
    discarded = F.col("_f").isNotNull() & (F.col("_e").isNull() | (F.col("_f") < F.col("_e")))
    keep = in_range & ~discarded & (F.col("_e").isNull() | (F.col("page") < F.col("_e")))
    return marked.withColumn("landed", F.coalesce(~card | keep, F.lit(False))).drop("_e", "_f")


def page_cutoff(parsed: DataFrame, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """Parsed, in-scope pages that the card board's paging rule keeps."""
    return mark_landed(parsed, max_pages).filter("landed").drop("landed")


def listing_page_cutoff(pages: DataFrame, max_pages: int = rules.MAX_PAGES,
                        card_host: str = rules.CARD_BOARD_HOST, categories=rules.CATEGORIES) -> DataFrame:
    """Kept in-scope card-board pages with their listing counts (always at least 1)."""
    cards = pages.filter(F.col("url").rlike(card_url_regex(card_host, categories, canonical_page=True)))
    kept = page_cutoff(parse_pages(cards, card_host=card_host), max_pages)
    return kept.select("page_id", "scraped_at", "category", "page", "listings")


def kept_pages(pages: DataFrame, max_pages: int = rules.MAX_PAGES,
               table_host: str = rules.TABLE_BOARD_HOST, card_host: str = rules.CARD_BOARD_HOST,
               areas=rules.FUNCTIONAL_AREAS, categories=rules.CATEGORIES) -> DataFrame:
    """Parsed pages a run lands: in-scope pages, card-board pages also past the cutoff.

    Failed table-board pages stay (they still mark their run) but hold no
    records; failed card-board pages are dropped by the cutoff.
    """
    scoped = pages.filter(in_scope(F.col("url"), table_host, card_host, areas, categories))
    return page_cutoff(parse_pages(scoped, table_host, card_host), max_pages)


def scrape_report(pages: DataFrame, max_pages: int = rules.MAX_PAGES,
                  table_host: str = rules.TABLE_BOARD_HOST, card_host: str = rules.CARD_BOARD_HOST,
                  areas=rules.FUNCTIONAL_AREAS, categories=rules.CATEGORIES) -> DataFrame:
    """Per run and section (area or category) of its board: pages, failed and empty ones, and landed listings.

    A section without any page in a run has a row of zeros. ``previous_listings`` is what the
    board's run before landed for the section, NULL for the first run. Pages are counted before
    any window orders the runs, so a window sees one small row for each run.
    """
    scoped = pages.filter(in_scope(F.col("url"), table_host, card_host, areas, categories))
    run = ["source", "scraped_at"]
    marked = mark_landed(parse_pages(scoped, table_host, card_host), max_pages)
    found = (marked.groupBy(*run, F.coalesce("functional_area_id", "category").alias("section"))
             .agg(F.count(F.lit(1)).alias("pages"), F.count_if("failed").alias("failed_pages"),
                  F.count_if(F.col("listings") == 0).alias("empty_pages"),
                  F.coalesce(F.sum(F.when(F.col("landed"), F.col("listings"))), F.lit(0)).alias("listings")))
    counts = ["pages", "failed_pages", "empty_pages", "listings"]
    sections = F.when(F.col("source") == rules.TABLE_BOARD, F.array(*map(F.lit, areas))).otherwise(F.array(*map(F.lit, categories)))
    # A run has few sections, so all its counts fit one row, from which the missing sections are filled in.
    whole = (found.groupBy(*run).agg(F.map_from_entries(F.collect_list(F.struct("section", F.struct(*counts)))).alias("found"))
             .select(*run, "found", F.explode(sections).alias("section"))
             .select(*run, "section", *[F.coalesce(F.col("found")[F.col("section")][c], F.lit(0)).alias(c) for c in counts]))
    before = F.lag("listings").over(Window.partitionBy("source", "section").orderBy("scraped_at"))
    return whole.withColumn("previous_listings", before)


def landed_records(kept: DataFrame) -> DataFrame:
    """Records of kept pages: ``page_id``, ``ordinal`` and the nine raw fields."""
    return unnest_listings(kept).select("page_id", "ordinal", *RECORD_FIELDS)


def landed_runs(kept: DataFrame) -> DataFrame:
    """The (source, scraped_at) runs of kept pages, with or without records."""
    return kept.select("source", "scraped_at").distinct()
