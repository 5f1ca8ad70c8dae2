"""Schemas of every stored layer. Every read passes one of these explicitly."""

from __future__ import annotations

from pyspark.sql import types as T

RECORD_FIELDS = [
    "source", "source_job_id", "title", "company", "location",
    "job_url", "category", "functional_area_id", "scraped_at",
]

# One raw record as landed by an extractor. File readers do not enforce
# nullability, so the two key fields are checked explicitly on ingest.
RAW_RECORD = T.StructType([T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS])

# One landed JSON file.
RAW_ENVELOPE = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("scraped_at", T.StringType(), True),
    T.StructField("record_count", T.LongType(), True),
    T.StructField("records", T.ArrayType(RAW_RECORD, True), True),
])

# A table of landed files: one row per file.
RAW_FILES = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("body", T.StringType(), True),
])

# Stored listing pages, one row per fetch.
LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("html", T.StringType(), True),
    T.StructField("scraped_at", T.StringType(), False),
])

BRONZE = T.StructType(
    list(RAW_RECORD.fields) + [
        T.StructField("_ingested_at", T.TimestampType(), True),
        T.StructField("_ingestion_date", T.StringType(), True),
    ]
)

SILVER = T.StructType([
    T.StructField("job_id", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("source_job_id", T.StringType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("title_normalized", T.StringType(), True),
    T.StructField("company", T.StringType(), True),
    T.StructField("company_normalized", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("job_url", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("scraped_at", T.TimestampType(), True),
    T.StructField("processed_at", T.TimestampType(), True),
])
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Silver as stored: with the values of the winning sighting that silver cleans or leaves out.
RAW_VALUES = ["title", "company", "location", "functional_area_id", "scraped_at"]
STORED_SILVER = T.StructType(list(SILVER.fields) + [
    T.StructField("raw", T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_VALUES]), True)])

RECENT_JOB = T.StructType([
    T.StructField("title", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("scraped_at", T.TimestampType(), True),
])

DIM_SKILLS = T.StructType([
    T.StructField("skill", T.StringType(), True),
    T.StructField("job_count", T.LongType(), True),
    T.StructField("unique_jobs", T.LongType(), True),
    T.StructField("last_seen", T.TimestampType(), True),
])

FACT_DAILY_JOBS = T.StructType([
    T.StructField("post_date", T.DateType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("district", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("job_count", T.LongType(), True),
    T.StructField("unique_companies", T.LongType(), True),
])

DIM_COMPANIES = T.StructType([
    T.StructField("company_normalized", T.StringType(), True),
    T.StructField("total_jobs", T.LongType(), True),
    T.StructField("unique_roles", T.LongType(), True),
    T.StructField("recent_jobs", T.ArrayType(RECENT_JOB, True), True),
])

SKILL_TRENDS = T.StructType([
    T.StructField("week", T.TimestampType(), True),
    T.StructField("skill", T.StringType(), True),
    T.StructField("job_count", T.LongType(), True),
])

JOB_SKILLS = T.StructType([
    T.StructField("job_id", T.StringType(), True),
    T.StructField("skill_name", T.StringType(), True),
])

GOLD_SCHEMAS = {
    "dim_skills": DIM_SKILLS,
    "fact_daily_jobs": FACT_DAILY_JOBS,
    "dim_companies": DIM_COMPANIES,
    "skill_trends": SKILL_TRENDS,
    "job_skills": JOB_SKILLS,
}

GOLD_KEYS = {
    "dim_skills": ["skill"],
    "fact_daily_jobs": ["post_date", "source", "district", "category"],
    "dim_companies": ["company_normalized"],
    "skill_trends": ["week", "skill"],
    "job_skills": ["job_id", "skill_name"],
}

# Serving tables: maximum string lengths, NOT NULL columns and keys.
SERVING_CONSTRAINTS = {
    "jobs": {
        "max_length": {"job_id": 64, "source": 50, "source_job_id": 100, "title": 500,
                       "title_normalized": 500, "company": 500, "company_normalized": 500,
                       "location": 255, "district": 100, "category": 100},
        "not_null": ["job_id", "source", "source_job_id"],
        "primary_key": ["job_id"],
    },
    "dim_skills": {
        "max_length": {"skill_name": 100},
        "not_null": ["skill_name"],
        "unique": ["skill_name"],
    },
    "job_skills": {
        "max_length": {"job_id": 64, "skill_name": 100},
        "not_null": ["job_id", "skill_name"],
        "primary_key": ["job_id", "skill_name"],
        "references": {"job_id": ("jobs", "job_id")},
    },
    "dim_companies": {
        "max_length": {"company_normalized": 500},
        "not_null": ["company_normalized"],
        "unique": ["company_normalized"],
    },
    "fact_daily_jobs": {
        "max_length": {"source": 50, "district": 100, "category": 100},
        "not_null": ["post_date"],
        "unique": ["post_date", "source", "district", "category"],
    },
    "skill_trends": {
        "max_length": {"skill_name": 100},
        "not_null": ["week_start", "skill_name"],
        "unique": ["week_start", "skill_name"],
    },
}
