"""Text rules against the published vectors, in default and legacy-compatible modes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobtide import functions as J

TITLES = [
    ("Senior Software Engineer", "senior software engineer", "senior software engineer"),
    ("Sr. Dev", "senior developer", "senior. developer"),
    ("Python Developer - URGENT", "python developer", "python developer"),
    ("Sr.Dev", "senior developer", "seniordev"),
    ("Jr SW QA Eng", "junior software quality assurance engineer", "junior software quality assurance engineer"),
    ("DevOps Mgr – Immediately needed", "devops manager", "devops manager"),
    ("Urgent - Driver", "urgent - driver", "urgent - driver"),
    ("\tClerk ", "clerk", "clerk"),
    ("- ASAP", "", ""),
    ("", None, None),
    (None, None, None),
    ("  ", None, None),
    ("eng eng", "engineer engineer", "engineer engineer"),
    ("QA Lead", "quality assurance lead", "quality assurance lead"),
]

COMPANIES = [
    ("ABC (Pvt) Ltd", "abc", "abc"),
    ("XYZ Holdings PLC", "xyz holdings", "xyz holdings"),
    ("Lincoln Holdings", "lincoln holdings", "loln holdings"),
    ("Unlimited Foods Ltd.", "unlimited foods", "un foods"),
    ("Acme Incorporated", "acme incorporated", "acmeorporated"),
    ("ABC Pvt. Ltd.", "abc", "abc"),
    ("ABC Private Limited", "abc", "abc"),
    ("ABC (Private) Limited", "abc (private)", "abc (private)"),
    ("Acme, Inc.", "acme,", "acme,"),
    ("Ltd", "", ""),
    ("", None, None),
    (None, None, None),
]

LOCATIONS = [
    ("Colombo 03", "Colombo"), ("Nugegoda", "Colombo"), ("Remote", "Unknown"),
    ("Kandy Road, Colombo", "Colombo"), ("Galle Road, Dehiwala", "Galle"), ("NEGOMBO", "Gampaha"),
    ("", None), (None, None), (" Jaffna ", "Jaffna"), ("Galle Rd, Wattala", "Galle"),
    ("MOUNT LAVINIA", "Colombo"),
]

SKILLS = [
    ("Python Developer needed", ["python"], ["python"]),
    ("Full Stack Developer - React, Node.js, PostgreSQL", ["javascript", "nodejs", "react", "sql"], None),
    ("Office Assistant", [], []),
    ("JAVA DEVELOPER with AWS experience", ["aws", "java"], ["aws", "java"]),
    ("C# Developer", ["csharp"], []),
    (".NET Developer", ["csharp"], []),
    ("ASP.NET Developer", ["csharp"], ["csharp"]),
    ("Node.js", ["javascript", "nodejs"], ["javascript", "nodejs"]),
    ("JavaScript and NoSQL", ["javascript", "nosql"], ["javascript", "nosql"]),
    ("AI/ML, CI/CD", ["jenkins", "machine_learning"], ["jenkins", "machine_learning"]),
    ("Rest House Keeper", ["api"], ["api"]),
    ("python_dev", [], []),
    (None, [], []),
    ("Go Lang and Apache Spark", ["golang", "spark"], ["golang", "spark"]),
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.mark.parametrize("compat", [False, True])
def test_normalize_title(spark, compat):
    df = _one_column(spark, [t[0] for t in TITLES])
    got = dict(df.select("v", J.normalize_title("v", compat=compat).alias("n")).collect())
    for raw, default, legacy in TITLES:
        assert got[raw] == (legacy if compat else default), raw


@pytest.mark.parametrize("compat", [False, True])
def test_normalize_company(spark, compat):
    df = _one_column(spark, [t[0] for t in COMPANIES])
    got = dict(df.select("v", J.normalize_company("v", compat=compat).alias("n")).collect())
    for raw, default, legacy in COMPANIES:
        assert got[raw] == (legacy if compat else default), raw


def test_extract_district(spark):
    df = _one_column(spark, [t[0] for t in LOCATIONS])
    got = dict(df.select("v", J.extract_district("v").alias("d")).collect())
    for raw, district in LOCATIONS:
        assert got[raw] == district, raw


@pytest.mark.parametrize("compat", [False, True])
def test_extract_skills(spark, compat):
    df = _one_column(spark, [t[0] for t in SKILLS])
    got = dict(df.select("v", J.extract_skills("v", compat=compat).alias("s")).collect())
    for raw, default, legacy in SKILLS:
        expected = default if (not compat or legacy is None) else legacy
        assert got[raw] == expected, raw


def test_job_id(spark):
    df = spark.createDataFrame([("vacancynet", "1001"), ("vacancynet", "")], "s string, i string")
    assert [r[0] for r in df.select(J.job_id("s", "i")).collect()] == [
        "867524b6de50bb00204d28f0342945c2", "3eead1fa7b70389795110d3bf9b12a43"]


def test_parse_scraped_at(spark):
    cases = {
        "2024-01-01T02:11:05.009561": dt.datetime(2024, 1, 1, 2, 11, 5, 9561),
        "2024-03-05 02:00:00+05:30": dt.datetime(2024, 3, 4, 20, 30),
        "2024-01-01T02:00:00Z": dt.datetime(2024, 1, 1, 2, 0),
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2024-01-01T02:00": dt.datetime(2024, 1, 1, 2, 0),
        "yesterday": None, "05/03/2024 02:00": None, "": None,
        "2024-02-30T02:00:00": None, "2024-1-1": None, " 2024-01-01": None,
        "2024-01-01T02:00:00.1234567": None,
    }
    df = _one_column(spark, list(cases))
    got = dict(df.select("v", J.parse_scraped_at("v")).collect())
    assert got == cases


def test_week_start_and_cutoff(spark):
    df = spark.createDataFrame([("2024-01-07T23:00:00",)], "v string")
    row = df.select(J.week_start(J.parse_scraped_at("v")).alias("w")).first()
    assert row["w"] == dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("2024-01-01T00:00:00",), ("2023-12-31T23:59:59.999999",)], "v string")
    kept = df.filter(J.parse_scraped_at("v") >= J.day_floor("2024-01-31", 30)).collect()
    assert [r["v"] for r in kept] == ["2024-01-01T00:00:00"]


def test_growth_pct(spark):
    df = spark.createDataFrame([(183, 160), (160, None), (5, 0), (1, 3), (2, 3), (100, 3), (3, 2)],
                               "c long, p long")
    got = [r[0] for r in df.select(J.growth_pct("c", "p")).collect()]
    assert got == [14.38, None, None, -66.67, -33.33, 3233.33, 50.0]


def test_urls(spark):
    df = spark.createDataFrame([("/v.jsp?VacancyID=1001",), ("/en/ad/qa-77.html",), ("/en/ad/clerk",), (None,)],
                               "h string")
    rows = df.select(J.vacancy_id_from_url("h"), J.ad_id_from_url("h"),
                     J.absolute_url("h", "https://x.example")).collect()
    assert rows[0][0] == "1001" and rows[1][1] == "77" and rows[2][1] == "/en/ad/clerk"
    assert rows[2][2] == "https://x.example/en/ad/clerk" and rows[3][2] == ""
