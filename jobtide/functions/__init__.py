"""Column-level rules: text normalization, skills, keys, links and time."""

from jobtide.functions.keys import absolute_url, ad_id_from_url, job_id, vacancy_id_from_url
from jobtide.functions.text import (
    extract_district,
    extract_skills,
    normalize_company,
    normalize_title,
    skill_matches,
    strip_whitespace,
    trim_spaces,
)
from jobtide.functions.timefn import day_floor, growth_pct, parse_scraped_at, post_date, week_start

__all__ = [
    "absolute_url", "ad_id_from_url", "job_id", "vacancy_id_from_url",
    "extract_district", "extract_skills", "normalize_company", "normalize_title",
    "skill_matches", "strip_whitespace", "trim_spaces",
    "day_floor", "growth_pct", "parse_scraped_at", "post_date", "week_start",
]
