"""Posting keys and link handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def job_id(source="source", source_job_id="source_job_id") -> Column:
    """Posting key: lower-case hex MD5 of ``source + '_' + source_job_id``.

    The same advert on two boards stays two postings. A NULL part is treated
    as '' so the key is never NULL; ingest rejects such rows anyway.
    """
    return F.md5(F.concat(F.coalesce(_c(source), F.lit("")), F.lit("_"),
                          F.coalesce(_c(source_job_id), F.lit(""))))


def vacancy_id_from_url(href) -> Column:
    """Table board id: digits of the first ``VacancyID=<digits>``, else ''."""
    return F.regexp_extract(_c(href), r"VacancyID=(\d+)", 1)


def ad_id_from_url(href) -> Column:
    """Card board id: digits of the first ``-<digits>.html``, else the href itself."""
    h = _c(href)
    return F.coalesce(F.nullif(F.regexp_extract(h, r"-(\d+)\.html", 1), F.lit("")), h)


def absolute_url(href, host: str) -> Column:
    """Prefix the board's host when the href starts with '/'; a missing href is ''."""
    h = F.coalesce(_c(href), F.lit(""))
    return F.when(h.startswith("/"), F.concat(F.lit(host), h)).otherwise(h)
