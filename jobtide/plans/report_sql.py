"""Reference SQL for the reports in :mod:`jobtide.plans.reports`, in DuckDB's dialect.

Each constant is one query over the stored tables registered as views under
their names (``bronze_sightings``, ``listing_pages``). They restate what
each report returns with plain relational SQL and serve as an independent
check of the Spark plans. Parameters are the reports' defaults, with
``as_of`` = 2024-07-01, the day after the last scrape of the stored data.

DuckDB's regular expressions have no lookbehind and an ASCII ``\\s``, so the
text rules are spelled with explicit character classes: a word edge is
matched as a captured neighbour (``(^|[^W])``) that the replacement puts
back, and each replacement runs twice so that neighbours consumed by one
match do not hide the next. The SQL text of the rules is generated from the
same rule tables the Spark expressions use.
"""

from __future__ import annotations

from jobtide import rules
from jobtide.schemas import SERVING_CONSTRAINTS

W = r"[\p{L}\p{N}_]"
NW = r"[^\p{L}\p{N}_]"
S = (r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
AS_OF_MINUS_30 = "TIMESTAMP '2024-06-01 00:00:00'"
AS_OF_MINUS_7 = "TIMESTAMP '2024-06-24 00:00:00'"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _re_escape(text: str) -> str:
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in text)


def _replace(expr: str, pattern: str, repl: str, twice: bool = True) -> str:
    out = f"regexp_replace({expr}, {_lit(pattern)}, {_lit(repl)}, 'g')"
    if twice:
        out = f"regexp_replace({out}, {_lit(pattern)}, {_lit(repl)}, 'g')"
    return out


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_lit(f'^{S}+|{S}+$')}, '', 'g')"


def _blank_null(expr: str, value: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL ELSE {value} END)"


def title_sql(expr: str) -> str:
    x = _strip(f"lower(trim({expr}, ' '))")
    x = f"regexp_replace({x}, {_lit(S + '*[-–]' + S + '*(urgent|immediate|asap).*$')}, '')"
    for abbr, word in rules.DOTTED_ABBREVIATIONS:
        x = _replace(x, f"(^|{NW}){abbr}\\.({W})", f"\\1{word} \\2")
        x = _replace(x, f"(^|{NW}){abbr}\\.", f"\\1{word}")
        x = _replace(x, f"(^|{NW}){abbr}($|{NW})", f"\\1{word}\\2")
    for abbr, word in rules.PLAIN_ABBREVIATIONS:
        x = _replace(x, f"(^|{NW}){abbr}($|{NW})", f"\\1{word}\\2")
    return _blank_null(expr, _strip(x))


# Legal forms as (needs a left word edge, core, ends with an optional dot).
_LEGAL_FORMS = [
    (False, r"\(pvt\)" + S + "*ltd", True),
    (True, r"pvt\.?" + S + "*ltd", True),
    (True, "private" + S + "*limited", False),
    (True, "plc", True),
    (True, "inc", True),
    (True, "limited", False),
    (True, "ltd", True),
]


def company_sql(expr: str) -> str:
    x = _strip(f"lower(trim({expr}, ' '))")
    for left_edge, core, dot in _LEGAL_FORMS:
        # Leading white space is deleted with the form; without any, a word
        # edge on the left is a captured neighbour that is put back.
        lefts = [(f"{S}+", False), (f"(^|{NW})", True)] if left_edge else [(f"{S}*", False)]
        # A trailing dot is deleted; otherwise the right edge is a captured
        # neighbour that is put back.
        rights = ([("\\.", False)] if dot else []) + [(f"($|{NW})", True)]
        for lpat, lkeep in lefts:
            for rpat, rkeep in rights:
                rep = ("\\1" if lkeep else "") + (("\\2" if lkeep else "\\1") if rkeep else "")
                x = _replace(x, lpat + core + rpat, rep)
    return _blank_null(expr, _strip(x))


def district_sql(expr: str) -> str:
    low = f"lower(trim({expr}, ' '))"
    whens = " ".join(f"WHEN contains({low}, {_lit(k)}) THEN {_lit(d)}" for k, d in rules.DISTRICT_KEYWORDS)
    return _blank_null(expr, f"(CASE {whens} ELSE {_lit(rules.UNKNOWN_DISTRICT)} END)")


def skills_sql(expr: str) -> str:
    low = f"lower(trim({expr}, ' '))"
    cases = []
    for name in sorted(rules.SKILL_TAXONOMY):
        alts = []
        for alias in rules.SKILL_TAXONOMY[name]:
            left = f"(^|{NW})" if (alias[0].isalnum() or alias[0] == "_") else ""
            right = f"($|{NW})" if (alias[-1].isalnum() or alias[-1] == "_") else ""
            alts.append(left + _re_escape(alias) + right)
        cases.append(f"CASE WHEN regexp_matches({low}, {_lit('|'.join(alts))}) THEN {_lit(name)} END")
    return f"list_filter([{', '.join(cases)}], lambda s: s IS NOT NULL)"


ISO = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
       r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")


def timestamp_sql(expr: str) -> str:
    local = (f"TRY_CAST(regexp_extract({expr}, "
             f"'^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?)?)', 1)"
             f" AS TIMESTAMP)")
    zone = f"regexp_extract({expr}, '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?([+-][0-9]{{2}}(:?[0-9]{{2}})?)$', 3)"
    digits = f"replace(substr({zone}, 2), ':', '')"
    minutes = (f"(CASE WHEN {zone} = '' THEN 0 ELSE (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END)"
               f" * (CAST(left({digits}, 2) AS INTEGER) * 60"
               f" + CASE WHEN length({digits}) = 4 THEN CAST(right({digits}, 2) AS INTEGER) ELSE 0 END) END)")
    return (f"(CASE WHEN regexp_full_match({expr}, {_lit(ISO)}) "
            f"THEN {local} - to_minutes({minutes}) END)")


SILVER_CTE = f"""
keyed AS (
  SELECT md5(coalesce(source, '') || '_' || coalesce(source_job_id, '')) AS job_id,
         source, source_job_id, title, company, location, job_url, category,
         functional_area_id, scraped_at, {timestamp_sql('scraped_at')} AS scraped_ts
  FROM bronze_sightings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY scraped_ts DESC NULLS LAST,
         title ASC NULLS FIRST, company ASC NULLS FIRST, location ASC NULLS FIRST,
         job_url ASC NULLS FIRST, category ASC NULLS FIRST, functional_area_id ASC NULLS FIRST,
         scraped_at ASC NULLS FIRST) AS rn
  FROM keyed),
winners AS (SELECT * FROM ranked WHERE rn = 1),
silver AS (
  SELECT job_id, source, source_job_id, trim(title, ' ') AS title,
         {title_sql('title')} AS title_normalized,
         trim(company, ' ') AS company, {company_sql('company')} AS company_normalized,
         trim(location, ' ') AS location, {district_sql('location')} AS district,
         job_url, category, scraped_ts AS scraped_at
  FROM winners),
skilled AS (SELECT *, {skills_sql('title')} AS skills FROM silver),
job_skill_rows AS (SELECT job_id, scraped_at, unnest(skills) AS skill FROM skilled),
dim_skills AS (
  SELECT skill, count(*) AS job_count, count(DISTINCT job_id) AS unique_jobs, max(scraped_at) AS last_seen
  FROM job_skill_rows GROUP BY skill),
skill_trends AS (
  SELECT date_trunc('week', scraped_at) AS week, skill, count(*) AS job_count
  FROM job_skill_rows GROUP BY ALL),
demand AS (
  SELECT skill AS skill_name, CAST(week AS DATE) AS week_start, job_count,
         lag(job_count) OVER (PARTITION BY skill ORDER BY week) AS prev_week
  FROM skill_trends WHERE week IS NOT NULL),
demand_growth AS (
  SELECT *, CASE WHEN prev_week > 0 THEN sign(job_count - prev_week)
              * ((abs(job_count - prev_week) * 20000 + prev_week) // (2 * prev_week)) / 100.0 END AS growth_pct
  FROM demand),
jws AS (SELECT job_id, title, company, district, job_url, scraped_at, skills FROM skilled)
"""


def _with(body: str) -> str:
    return "WITH " + SILVER_CTE.strip() + "\n" + body


DEDUP_LATEST_SQL = _with("""SELECT job_id, source, source_job_id, title, company, location, job_url,
       category, functional_area_id, scraped_at FROM winners""")

NORMALIZE_TITLE_SQL = f"SELECT title, {title_sql('title')} AS title_normalized FROM (SELECT DISTINCT title FROM bronze_sightings)"
NORMALIZE_COMPANY_SQL = f"SELECT company, {company_sql('company')} AS company_normalized FROM (SELECT DISTINCT company FROM bronze_sightings)"
EXTRACT_DISTRICT_SQL = f"SELECT location, {district_sql('location')} AS district FROM (SELECT DISTINCT location FROM bronze_sightings)"
EXTRACT_SKILLS_SQL = f"SELECT title, {skills_sql('title')} AS skills FROM (SELECT DISTINCT title FROM bronze_sightings)"
PARSE_SCRAPED_AT_SQL = f"SELECT scraped_at, {timestamp_sql('scraped_at')} AS scraped_ts FROM (SELECT DISTINCT scraped_at FROM bronze_sightings)"

STAGE_COUNTS_SQL = _with("""SELECT * FROM (
  SELECT 'bronze' AS stage, source, count(*) AS rows FROM bronze_sightings GROUP BY source
  UNION ALL SELECT 'bronze_empty_id', source, count(*) FILTER (WHERE source_job_id = '') FROM bronze_sightings GROUP BY source
  UNION ALL SELECT 'silver', source, count(*) FROM silver GROUP BY source) WHERE rows > 0""")

JOB_SKILLS_SQL = _with("SELECT job_id, skill AS skill_name FROM job_skill_rows")
DIM_SKILLS_SQL = _with("SELECT skill, job_count, unique_jobs, last_seen FROM dim_skills ORDER BY job_count DESC, skill")
FACT_DAILY_JOBS_SQL = _with("""SELECT CAST(scraped_at AS DATE) AS post_date, source, district, category,
       count(*) AS job_count, count(DISTINCT company_normalized) AS unique_companies
FROM silver GROUP BY ALL ORDER BY post_date NULLS FIRST, source NULLS FIRST""")
DIM_COMPANIES_SQL = _with("""SELECT company_normalized, count(*) AS total_jobs,
       count(DISTINCT title_normalized) AS unique_roles,
       list(struct_pack(title := title, district := district, scraped_at := scraped_at)
            ORDER BY scraped_at DESC NULLS LAST, title ASC NULLS FIRST, district ASC NULLS FIRST) AS recent_jobs
FROM silver WHERE company_normalized IS NOT NULL GROUP BY company_normalized
ORDER BY total_jobs DESC, company_normalized""")
SKILL_TRENDS_SQL = _with("SELECT week, skill, job_count FROM skill_trends ORDER BY week NULLS FIRST, job_count DESC, skill")
JOBS_BY_DISTRICT_SQL = _with(f"""SELECT district, count(*) AS job_count,
       count(DISTINCT company_normalized) AS companies,
       coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories
FROM silver WHERE scraped_at >= {AS_OF_MINUS_30} GROUP BY district
ORDER BY job_count DESC, district NULLS FIRST""")
TRENDING_SKILLS_SQL = _with(f"""SELECT skill AS skill_name, job_count, unique_jobs, last_seen,
       rank() OVER (ORDER BY job_count DESC) AS rank
FROM dim_skills WHERE last_seen >= {AS_OF_MINUS_30} ORDER BY rank, skill_name""")
TOP_TRENDING_SKILLS_SQL = _with(f"""SELECT skill_name, job_count, rank FROM (
  SELECT skill AS skill_name, job_count, rank() OVER (ORDER BY job_count DESC) AS rank
  FROM dim_skills WHERE last_seen >= {AS_OF_MINUS_30}) ORDER BY rank, skill_name LIMIT 20""")
SKILL_DEMAND_TREND_SQL = _with("""SELECT skill_name, week_start, job_count, prev_week, CAST(growth_pct AS DOUBLE) AS growth_pct
FROM demand_growth ORDER BY week_start DESC, job_count DESC, skill_name""")
SKILL_TREND_SQL = _with("""SELECT week_start, job_count, CAST(growth_pct AS DOUBLE) AS growth_pct
FROM demand_growth WHERE skill_name = 'rust' ORDER BY week_start DESC LIMIT 12""")
JOBS_WITH_SKILLS_SQL = _with("SELECT * FROM jws")
MATCHING_JOBS_SQL = _with("""SELECT * FROM jws WHERE district = 'Colombo' AND list_contains(skills, 'python')
  AND title ILIKE '%dev%' ESCAPE '\\'""")
COUNT_MATCHING_JOBS_SQL = _with("""SELECT count(DISTINCT job_id) AS total, CAST(20 AS BIGINT) AS per_page,
       CAST((count(DISTINCT job_id) + 19) // 20 AS BIGINT) AS pages
FROM jws WHERE district = 'Colombo' AND list_contains(skills, 'python') AND title ILIKE '%dev%' ESCAPE '\\'""")
LIST_JOBS_SQL = _with("SELECT * FROM jws ORDER BY scraped_at DESC NULLS FIRST, job_id LIMIT 20 OFFSET 20")
GET_JOB_SQL = _with("SELECT * FROM jws WHERE job_id = md5('vacancynet_')")
JOBS_FOR_SKILL_SQL = _with("""SELECT job_id, title, company, district, job_url, scraped_at
FROM jws WHERE list_contains(skills, 'python')""")
LATEST_JOBS_FOR_SKILL_SQL = _with("""SELECT job_id, title, company, district, job_url, scraped_at
FROM jws WHERE list_contains(skills, 'python') ORDER BY scraped_at DESC NULLS FIRST, job_id LIMIT 20""")

# Counting the values that differ from the ones before them numbers the versions.
BUILD_POSTING_HISTORY_SQL = _with("""SELECT job_id, version, any_value(title) AS title, any_value(company) AS company,
       any_value(location) AS location, any_value(job_url) AS job_url, any_value(category) AS category,
       any_value(functional_area_id) AS functional_area_id, min(scraped_ts) AS valid_from,
       lead(min(scraped_ts)) OVER (PARTITION BY job_id ORDER BY version) AS valid_to
FROM (SELECT *, sum(CASE WHEN state IS NOT DISTINCT FROM before THEN 0 ELSE 1 END)
             OVER (PARTITION BY job_id ORDER BY scraped_ts) AS version
      FROM (SELECT *, lag(state) OVER (PARTITION BY job_id ORDER BY scraped_ts) AS before
            FROM (SELECT *, [title, company, location, job_url, category, functional_area_id] AS state
                  FROM keyed WHERE scraped_ts IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY job_id, scraped_ts ORDER BY title NULLS FIRST, company NULLS FIRST,
                      location NULLS FIRST, job_url NULLS FIRST, category NULLS FIRST, functional_area_id NULLS FIRST) = 1)))
GROUP BY job_id, version""")
MERGE_REPOSTS_SQL = f"""WITH adverts AS (
  SELECT {company_sql('company')} AS company_normalized, {title_sql('title')} AS title_normalized, source, source_job_id,
         {timestamp_sql('scraped_at')} AS ts FROM bronze_sightings),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER one <= INTERVAL 720 HOUR THEN 0 ELSE 1 END AS new
  FROM adverts WHERE company_normalized IS NOT NULL AND title_normalized IS NOT NULL AND ts IS NOT NULL
  WINDOW one AS (PARTITION BY company_normalized, title_normalized ORDER BY ts)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY company_normalized, title_normalized ORDER BY ts) AS opening FROM marked)
SELECT company_normalized, title_normalized, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT (source, source_job_id)) AS postings
FROM numbered GROUP BY company_normalized, title_normalized, opening"""

_SEEN_CTE = f"""seen AS (SELECT DISTINCT {company_sql('company')} AS company_normalized, source, source_job_id,
       {timestamp_sql('scraped_at')} AS ts FROM bronze_sightings)"""
EMPLOYER_ACTIVITY_SQL = f"""WITH {_SEEN_CTE},
firsts AS (SELECT company_normalized, source, source_job_id, min(ts) AS ts, 1 AS new FROM seen
           WHERE company_normalized IS NOT NULL GROUP BY ALL)
SELECT company_normalized, CAST(date_trunc('week', ts) AS DATE) AS week_start,
       count(new) AS new_postings, count(*) - count(new) AS resightings
FROM seen LEFT JOIN firsts USING (company_normalized, source, source_job_id, ts)
WHERE company_normalized IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
DAILY_OPEN_POSTINGS_SQL = f"""WITH {_SEEN_CTE},
spans AS (SELECT source, source_job_id, CAST(min(ts) AS DATE) AS a, CAST(max(ts) AS DATE) AS b
          FROM seen WHERE ts IS NOT NULL GROUP BY ALL),
days AS (SELECT source, CAST(unnest(generate_series(min(a), max(b), INTERVAL 1 DAY)) AS DATE) AS day
         FROM spans GROUP BY source)
SELECT source, day, count(*) FILTER (day BETWEEN a AND b) AS open_jobs, count(*) FILTER (a = day) AS opened_jobs,
       count(*) FILTER (b = day - 1) AS closed_jobs
FROM days JOIN spans USING (source) GROUP BY ALL"""
DISTRICT_SKILL_DEMAND_SQL = _with(f"""SELECT district, skill_name, count(*) AS job_count
FROM (SELECT district, unnest(skills) AS skill_name FROM skilled WHERE scraped_at >= {AS_OF_MINUS_30}) GROUP BY ALL""")
SKILL_PAIRS_SQL = _with("""SELECT x.skill AS skill_a, y.skill AS skill_b, count(*) AS job_count,
       count(*) * (SELECT count(*) FROM silver) / (any_value(a.job_count) * any_value(b.job_count)) AS lift
FROM job_skill_rows x JOIN job_skill_rows y ON x.job_id = y.job_id AND x.skill < y.skill
JOIN dim_skills a ON a.skill = x.skill JOIN dim_skills b ON b.skill = y.skill GROUP BY ALL""")
REGISTER_SERVING_VIEWS_SQL = _with(f"""SELECT 'v_trending_skills' AS view_name, count(*) AS row_count
FROM dim_skills WHERE last_seen >= {AS_OF_MINUS_30}
UNION ALL SELECT 'v_jobs_with_skills', count(*) FROM jws
UNION ALL SELECT 'v_jobs_by_district', count(DISTINCT coalesce(district, '')) FROM silver WHERE scraped_at >= {AS_OF_MINUS_30}
UNION ALL SELECT 'v_skill_demand_trend', count(*) FROM demand""")

LISTING_SURVIVAL_SQL = _with(f"""SELECT skill_name, days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY skill_name ORDER BY days) AS share_open
FROM (SELECT skill_name, days, closed, sum(n) OVER (PARTITION BY skill_name ORDER BY days DESC)::BIGINT AS at_risk
      FROM (WITH {_SEEN_CTE},
            spans AS (SELECT source, source_job_id, CAST(min(ts) AS DATE) AS a, CAST(max(ts) AS DATE) AS b
                      FROM seen WHERE ts IS NOT NULL GROUP BY ALL),
            boards AS (SELECT source, max(b) AS latest FROM spans GROUP BY source)
            SELECT skill AS skill_name, b - a + 1 AS days, count(*) AS n, count(*) FILTER (b < latest) AS closed
            FROM spans JOIN boards USING (source)
            JOIN job_skill_rows ON job_id = md5(source || '_' || source_job_id) GROUP BY ALL))
WHERE closed > 0""")

_TABLE_SCOPE = (r"^https://www\.vacancynet\.example/applicant/vacancybyfunctionalarea\.jsp\?FA=("
                + "|".join(rules.FUNCTIONAL_AREAS) + ")$")
_CARD_SCOPE = (r"^https://adbazaar\.example/en/jobs/(" + "|".join(rules.CATEGORIES)
               + r")\?page=([1-9][0-9]*)$")
SELECT_LISTING_PAGES_SQL = f"""SELECT page_id,
  CASE WHEN regexp_matches(url, {_lit(_TABLE_SCOPE)}) THEN 'vacancynet' ELSE 'adbazaar' END AS source,
  CASE WHEN regexp_matches(url, {_lit(_TABLE_SCOPE)}) THEN regexp_extract(url, {_lit(_TABLE_SCOPE)}, 1) END AS functional_area_id,
  CASE WHEN regexp_matches(url, {_lit(_CARD_SCOPE)}) THEN regexp_extract(url, {_lit(_CARD_SCOPE)}, 1) END AS category,
  CASE WHEN regexp_matches(url, {_lit(_TABLE_SCOPE)}) THEN CAST(1 AS BIGINT)
       ELSE CAST(regexp_extract(url, {_lit(_CARD_SCOPE)}, 2) AS BIGINT) END AS page,
  scraped_at
FROM listing_pages WHERE regexp_matches(url, {_lit(_TABLE_SCOPE)}) OR regexp_matches(url, {_lit(_CARD_SCOPE)})"""


# The key and text columns of each serving table.
_SERVING_TABLES = {
    "jobs": "SELECT * FROM silver",
    "dim_skills": "SELECT skill AS skill_name, job_count FROM dim_skills",
    "job_skills": "SELECT job_id, skill AS skill_name FROM job_skill_rows",
    "dim_companies": "SELECT company_normalized FROM silver WHERE company_normalized IS NOT NULL GROUP BY 1",
    "fact_daily_jobs": "SELECT CAST(scraped_at AS DATE) AS post_date, source, district, category FROM silver GROUP BY ALL",
    "skill_trends": "SELECT CAST(week AS DATE) AS week_start, skill AS skill_name FROM skill_trends WHERE week IS NOT NULL",
}


def _constraint_sql() -> str:
    tables = _SERVING_TABLES
    parts = []
    for table, spec in SERVING_CONSTRAINTS.items():
        src = f"({tables[table]})"
        for col, limit in spec.get("max_length", {}).items():
            parts.append(f"SELECT '{table}.{col}.max_length' AS constraint_name, "
                         f"count(*) FILTER (WHERE length({col}) > {limit}) AS violations FROM {src}")
        for col in spec.get("not_null", []):
            parts.append(f"SELECT '{table}.{col}.not_null', count(*) FILTER (WHERE {col} IS NULL) FROM {src}")
        for kind in ("primary_key", "unique"):
            if kind in spec:
                keys = ", ".join(spec[kind])
                nn = " AND ".join(f"{k} IS NOT NULL" for k in spec[kind])
                parts.append(f"SELECT '{table}.{kind}', coalesce(sum(n - 1), 0) FROM "
                             f"(SELECT count(*) AS n FROM {src} WHERE {nn} GROUP BY {keys})")
        for col, (parent, pcol) in spec.get("references", {}).items():
            parts.append(f"SELECT '{table}.{col}.references', count(*) FROM {src} c "
                         f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM ({tables[parent]}))")
    return _with("SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM (\n"
                 + "\nUNION ALL ".join(parts) + ")")


def _refused_sql() -> str:
    parts = []
    columns = ["job_id", "skill_name", "company_normalized", "post_date", "source", "district", "category"]
    for table, spec in SERVING_CONSTRAINTS.items():
        keys = spec.get("primary_key") or spec["unique"]
        rules = ([f"CASE WHEN length({c}) > {n} THEN '{table}.{c}.max_length' END" for c, n in spec.get("max_length", {}).items()]
                 + [f"CASE WHEN {c} IS NULL THEN '{table}.{c}.not_null' END" for c in spec.get("not_null", [])])
        for column, (parent, key) in spec.get("references", {}).items():
            rules.append(f"CASE WHEN {column} IN (SELECT {key} FROM {parent}_refused) THEN '{table}.{column}.references' END")
        kept = ", ".join(c if c in keys else f"NULL AS {c}" for c in columns)
        parts.append(f"{table}_refused AS (SELECT '{table}' AS table_name, {kept}, "
                     f"list_sort(list_filter([{', '.join(rules)}], lambda r: r IS NOT NULL)) AS broken_rules "
                     f"FROM ({_SERVING_TABLES[table]}) WHERE len(broken_rules) > 0)")
    return (_with("").rstrip() + ",\n" + ",\n".join(parts) + "\n"
            + "\nUNION ALL ".join(f"SELECT * FROM {table}_refused" for table in SERVING_CONSTRAINTS))


CHECK_CONSTRAINTS_SQL = _constraint_sql()
SPLIT_SERVING_ROWS_SQL = _refused_sql()

REPORT_SQL = {
    "job_skills": JOB_SKILLS_SQL,
    "dim_skills": DIM_SKILLS_SQL,
    "fact_daily_jobs": FACT_DAILY_JOBS_SQL,
    "dim_companies": DIM_COMPANIES_SQL,
    "skill_trends": SKILL_TRENDS_SQL,
    "jobs_by_district": JOBS_BY_DISTRICT_SQL,
    "trending_skills": TRENDING_SKILLS_SQL,
    "skill_demand_trend": SKILL_DEMAND_TREND_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "select_listing_pages": SELECT_LISTING_PAGES_SQL,
    "dedup_latest": DEDUP_LATEST_SQL,
    "normalize_title": NORMALIZE_TITLE_SQL,
    "normalize_company": NORMALIZE_COMPANY_SQL,
    "extract_district": EXTRACT_DISTRICT_SQL,
    "extract_skills": EXTRACT_SKILLS_SQL,
    "parse_scraped_at": PARSE_SCRAPED_AT_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "jobs_with_skills": JOBS_WITH_SKILLS_SQL,
    "matching_jobs": MATCHING_JOBS_SQL,
    "count_matching_jobs": COUNT_MATCHING_JOBS_SQL,
    "list_jobs": LIST_JOBS_SQL,
    "get_job": GET_JOB_SQL,
    "jobs_for_skill": JOBS_FOR_SKILL_SQL,
    "latest_jobs_for_skill": LATEST_JOBS_FOR_SKILL_SQL,
    "top_trending_skills": TOP_TRENDING_SKILLS_SQL,
    "skill_trend": SKILL_TREND_SQL,
    "register_serving_views": REGISTER_SERVING_VIEWS_SQL,
    "employer_activity": EMPLOYER_ACTIVITY_SQL,
    "daily_open_postings": DAILY_OPEN_POSTINGS_SQL,
    "district_skill_demand": DISTRICT_SKILL_DEMAND_SQL,
    "skill_pairs": SKILL_PAIRS_SQL,
    "merge_reposts": MERGE_REPOSTS_SQL,
    "listing_survival": LISTING_SURVIVAL_SQL,
}

# Results that a job writes and reads back.
RUN_SQL = {
    "build_posting_history": BUILD_POSTING_HISTORY_SQL,
    "split_serving_rows": SPLIT_SERVING_ROWS_SQL,
}
