"""Reports over a data folder of stored tables, one function per report.

Each function takes ``(spark, data_dir, **parameters)``: it reads the
tables it needs from ``<data_dir>/<table>.parquet`` with explicit schemas
and returns a lazy DataFrame. Silver is derived from all of bronze
(``build_silver``) and gold from silver, exactly as the batch jobs build
them, so a report over the stored tables equals the report over the built
layers.

``as_of=None`` means "as of the end of the data": the day after the latest
valid scrape time in bronze. Lookup parameters default to common examples
and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import functions as J
from jobtide import rules
from jobtide.operators import gold as G
from jobtide.operators import market as M
from jobtide.operators import quality as Q
from jobtide.operators import serving as V
from jobtide.operators import silver as S
from jobtide.operators.history import openings
from jobtide.schemas import BRONZE, LISTING_PAGES, RAW_FILES
from jobtide.session import configure, limit_split_size
from jobtide.sources import jdbc as X
from jobtide.sources import listings as L

TABLE_SCHEMAS = {
    "bronze_sightings": BRONZE,
    "listing_pages": LISTING_PAGES,
    "raw_envelopes": RAW_FILES,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    configure(spark)
    limit_split_size(spark)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[f.name for f in schema.fields])


def bronze(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "bronze_sightings")


def silver(spark, data_dir, now=None) -> DataFrame:
    return S.build_silver(bronze(spark, data_dir), now=now)


def end_of_data(bronze_df: DataFrame) -> dt.date:
    """The day after the latest valid scrape time (one scalar aggregate)."""
    latest = bronze_df.agg(F.max(J.parse_scraped_at("scraped_at")).alias("m")).first()["m"]
    if latest is None:
        return dt.date.today()
    return latest.date() + dt.timedelta(days=1)


def _as_of(spark, data_dir, as_of):
    return end_of_data(bronze(spark, data_dir)) if as_of is None else as_of


# Silver-level reports -------------------------------------------------------

def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest raw sighting of each posting, raw values as stored."""
    return S.dedup_latest(bronze(spark, data_dir))


def build_silver_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver postings derived from all of bronze (no write)."""
    return silver(spark, data_dir)


def _distinct_values(spark, data_dir, column):
    return bronze(spark, data_dir).select(column).distinct()


def normalize_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw title with its normalized form."""
    return _distinct_values(spark, data_dir, "title").select(
        "title", J.normalize_title("title").alias("title_normalized"))


def normalize_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw employer name with its normalized form."""
    return _distinct_values(spark, data_dir, "company").select(
        "company", J.normalize_company("company").alias("company_normalized"))


def extract_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw location with its district."""
    return _distinct_values(spark, data_dir, "location").select(
        "location", J.extract_district("location").alias("district"))


def extract_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw title with the skills it names."""
    return _distinct_values(spark, data_dir, "title").select(
        "title", J.extract_skills("title").alias("skills"))


def parse_scraped_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw scrape-time text with its UTC timestamp."""
    return _distinct_values(spark, data_dir, "scraped_at").select(
        "scraped_at", J.parse_scraped_at("scraped_at").alias("scraped_ts"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stage and board."""
    b = bronze(spark, data_dir)
    return Q.stage_counts(b, S.build_silver(b))


# Gold-level reports -------------------------------------------------------

def _skilled(spark, data_dir):
    return G.with_skills(silver(spark, data_dir))


def job_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.job_skills(_skilled(spark, data_dir))


def dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_dim_skills(G.dim_skills(_skilled(spark, data_dir)))


def fact_daily_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_fact_daily_jobs(G.fact_daily_jobs(silver(spark, data_dir)))


def dim_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_dim_companies(G.dim_companies(silver(spark, data_dir)))


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.order_skill_trends(G.skill_trends(_skilled(spark, data_dir)))


# Serving reports --------------------------------------------------------

def jobs_by_district(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    return V.order_by_district(V.jobs_by_district(silver(spark, data_dir), as_of))


def trending_skills(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    return V.order_trending(V.trending_skills(G.dim_skills(_skilled(spark, data_dir)), as_of))


def top_trending_skills(spark: SparkSession, data_dir: str, as_of=None,
                        limit: int = rules.DEFAULT_TRENDING) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    return V.top_trending_skills(G.dim_skills(_skilled(spark, data_dir)), as_of, limit)


def skill_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.order_demand_trend(V.skill_demand_trend(G.skill_trends(_skilled(spark, data_dir))))


def skill_trend(spark: SparkSession, data_dir: str, skill: str = "rust") -> DataFrame:
    demand = V.skill_demand_trend(G.skill_trends(_skilled(spark, data_dir)))
    return V.skill_trend(demand, skill)


def jobs_with_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.jobs_with_skills(silver(spark, data_dir))


def matching_jobs(spark: SparkSession, data_dir: str, district: str | None = "Colombo",
                  skill: str | None = "python", search: str | None = "dev") -> DataFrame:
    return V.matching_jobs(silver(spark, data_dir), district, skill, search)


def count_matching_jobs(spark: SparkSession, data_dir: str, district: str | None = "Colombo",
                        skill: str | None = "python", search: str | None = "dev",
                        per_page: int = rules.DEFAULT_PER_PAGE) -> DataFrame:
    return V.count_matching_jobs(silver(spark, data_dir), district, skill, search, per_page)


def list_jobs(spark: SparkSession, data_dir: str, page: int = 2,
              per_page: int = rules.DEFAULT_PER_PAGE, district: str | None = None,
              skill: str | None = None, search: str | None = None) -> DataFrame:
    return V.list_jobs(silver(spark, data_dir), page, per_page, district, skill, search)


def next_jobs(spark: SparkSession, data_dir: str, scraped_at=None, job_id: str = "",
              per_page: int = rules.DEFAULT_PER_PAGE, district: str | None = None,
              skill: str | None = None, search: str | None = None) -> DataFrame:
    """The page after a given posting; without one, the first page."""
    return V.next_jobs(silver(spark, data_dir), scraped_at, job_id, per_page, district, skill, search)


def get_job(spark: SparkSession, data_dir: str, job_id: str | None = None,
            source: str = rules.TABLE_BOARD, source_job_id: str = "") -> DataFrame:
    """One posting by ``job_id``, or by its board key when no id is given."""
    if job_id is None:
        job_id = hashlib.md5(f"{source}_{source_job_id}".encode("utf-8")).hexdigest()
    return V.get_job(silver(spark, data_dir), job_id)


def jobs_for_skill(spark: SparkSession, data_dir: str, skill: str = "python") -> DataFrame:
    return V.jobs_for_skill(silver(spark, data_dir), skill)


def latest_jobs_for_skill(spark: SparkSession, data_dir: str, skill: str = "python",
                          limit: int = rules.DEFAULT_PER_PAGE) -> DataFrame:
    return V.latest_jobs_for_skill(silver(spark, data_dir), skill, limit)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the serving tables as they would be loaded."""
    skilled = G.with_skills(silver(spark, data_dir)).persist()
    s = skilled.drop("skills")
    gold = {
        "dim_skills": G.dim_skills(skilled),
        "job_skills": G.job_skills(skilled),
        "dim_companies": G.dim_companies(s),
        "fact_daily_jobs": G.fact_daily_jobs(s),
        "skill_trends": G.skill_trends(skilled),
    }
    try:
        report = Q.check_constraints(X.serving_tables(s, gold))
        return spark.createDataFrame(report.collect(), report.schema)  # one row for each constraint
    finally:
        skilled.unpersist()


def register_serving_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Register the serving views for SQL users of the session; returns each view's name and number of rows."""
    as_of = _as_of(spark, data_dir, as_of)
    skilled = _skilled(spark, data_dir)
    names = V.register_views(skilled.drop("skills"), G.dim_skills(skilled), G.skill_trends(skilled), as_of)
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count")
              for n in names]
    return reduce(DataFrame.unionByName, counts)


# Job-market reports -------------------------------------------------------

def employer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is actively hiring: new postings and re-sightings per employer and week."""
    return M.employer_activity(bronze(spark, data_dir))


def daily_open_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of the job market: open, opened and closed postings per board and day."""
    return M.daily_open_postings(bronze(spark, data_dir))


def district_skill_demand(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Which skills each district asked for in the last 30 days."""
    return M.district_skill_demand(_skilled(spark, data_dir), _as_of(spark, data_dir, as_of))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which skills employers ask for together."""
    return M.skill_pairs(_skilled(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which skills are hard to hire for: how long postings that name them stay listed."""
    return M.listing_survival(bronze(spark, data_dir), _skilled(spark, data_dir))


def merge_reposts(spark: SparkSession, data_dir: str, max_gap_days: int = 30) -> DataFrame:
    """Openings: adverts that an employer lists again under new ids, counted once."""
    return openings(bronze(spark, data_dir), max_gap_days)


# Listing pages ------------------------------------------------------------

def pages(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "listing_pages")


def select_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.select_listing_pages(pages(spark, data_dir))


def listing_page_cutoff(spark: SparkSession, data_dir: str, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    return L.listing_page_cutoff(pages(spark, data_dir), max_pages)


def scrape_report(spark: SparkSession, data_dir: str, max_pages: int = rules.MAX_PAGES) -> DataFrame:
    """What each scrape run found per area or category, beside the run before."""
    return L.scrape_report(pages(spark, data_dir), max_pages)


def extract_table_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_table_listings(pages(spark, data_dir))


def extract_card_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.extract_card_listings(pages(spark, data_dir))
