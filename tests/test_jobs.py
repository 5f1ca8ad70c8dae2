"""Batch jobs: ingest, backfill, landing round trip, silver merge, gold, quality, constraints."""

import json
import os

import pytest
from pyspark.sql import functions as F

import oracle
from jobtide.operators import gold as G
from jobtide.operators import quality as Q
from jobtide.operators import silver as S
from jobtide.plans import jobs, reports
from jobtide.schemas import BRONZE, RAW_FILES, SILVER_COLUMNS
from jobtide.sources import bronze as B
from jobtide.sources import layers as Y
from jobtide.sources import raw as R
from jobtide.streaming.silver_stream import start_silver_upsert

# A made-up record for the test.
REC = {"source": "vacancynet", "source_job_id": "1", "title": "Dev", "company": "A", "job_url": "u",
       "functional_area_id": "1", "scraped_at": "2024-05-02T02:00:00"}


def _files(spark, rows):
    return spark.createDataFrame(rows, RAW_FILES)


def _env(records, extra=None):
    body = {"source": "vacancynet", "scraped_at": "2024-05-02T02:00:00", "record_count": len(records),
            "records": records}
    body.update(extra or {})
    return json.dumps(body, indent=2)


def test_ingest_valid_rerun_and_invalid(spark, workdir):
    path = f"{workdir}/bronze"
    files = _files(spark, [
        ("vacancynet/2024-05-02/a.json", _env([REC, dict(REC, source_job_id="2", salary_text="x")])),
        ("vacancynet/2024-05-02/a.json", _env([REC])),          # landed twice
        ("vacancynet/2024-05-02/b.json", "{}"),
        ("vacancynet/2024-05-03/c.json", _env([dict(REC, title=None)])),
    ])
    assert jobs.ingest_bronze(spark, files, "2024-05-02", path) == 3
    assert jobs.ingest_bronze(spark, files, "2024-05-02", path) == 3  # replaces, not appends
    assert jobs.ingest_bronze(spark, files, "2024-05-03", path) == 1
    got = B.scan_bronze(spark, path, "2024-05-02")
    assert got.count() == 3 and got.filter(F.col("source_job_id") == "1").count() == 2
    assert B.scan_bronze(spark, path).count() == 4
    # Made-up, deliberately broken envelopes for the test: truncated JSON and a NULL id.
    for bad in ('{"records": [{"source": "x"', json.dumps({"records": [{"source": "x", "source_job_id": None}]})):
        broken = _files(spark, [("vacancynet/2024-05-04/a.json", _env([REC])),
                                ("vacancynet/2024-05-04/z.json", bad)])
        with pytest.raises(Exception):
            jobs.ingest_bronze(spark, broken, "2024-05-04", path)
    assert B.scan_bronze(spark, path, "2024-05-04").count() == 0
    assert jobs.ingest_bronze(spark, files, "2024-05-09", path) == 0


def test_backfill_resumes(spark, workdir):
    # Made-up envelopes for the test; the 2024-05-04 one is deliberately truncated.
    files = _files(spark, [
        ("vacancynet/2024-05-02/a.json", _env([REC])),
        ("vacancynet/2024-05-04/a.json", "{truncated"),
        ("adbazaar/2024-05-05/a.json", _env([REC, REC])),
    ])
    out = {r.run_date: (r.status, r.rows_written) for r in jobs.backfill_bronze(
        spark, files, "2024-05-01", "2024-05-05", f"{workdir}/b", f"{workdir}/p", dates_per_job=2).collect()}
    assert out == {"2024-05-01": ("no_files", 0), "2024-05-02": ("written", 1), "2024-05-03": ("no_files", 0),
                   "2024-05-04": ("failed", 0), "2024-05-05": ("written", 2)}
    again = {r.run_date: (r.status, r.rows_written) for r in jobs.backfill_bronze(
        spark, files, "2024-05-01", "2024-05-05", f"{workdir}/b", f"{workdir}/p").collect()}
    assert again == out
    assert B.scan_bronze(spark, f"{workdir}/b").count() == 3


def test_landing_round_trip(spark, workdir, data_root):
    pages = reports.load_table(spark, f"{data_root}/sf0.001", "listing_pages")
    raw = f"{workdir}/raw"
    landed = jobs.land_raw_listings(spark, pages, raw, pages_per_envelope=4)
    assert landed > 0
    for dirpath, _, names in os.walk(raw):
        for name in names:
            if name.endswith(".json"):
                body = json.load(open(os.path.join(dirpath, name), encoding="utf-8"))
                assert body["record_count"] == len(body["records"])
                assert os.path.relpath(dirpath, raw).split(os.sep)[0] == body["source"]
    back = R.unnest_records(R.parse_envelopes(R.scan_raw_envelopes(spark, raw)))
    from jobtide.sources import listings as L
    kept = L.kept_pages(pages)
    expected = L.landed_records(kept).drop("page_id", "ordinal")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_merge_equals_rebuild(spark, workdir, data_root):
    bronze = reports.bronze(spark, f"{data_root}/odd")
    path = f"{workdir}/silver"
    jobs.build_silver(spark, bronze.filter(F.col("_ingestion_date") < "2024-05-02"), path)
    assert jobs.merge_silver_day(spark, bronze, path, "2024-05-02") > 0
    assert jobs.merge_silver_day(spark, bronze, path, "2024-05-02") == 0
    cols = [c for c in SILVER_COLUMNS if c != "processed_at"]
    merged = oracle.rows_of_spark(Y.scan_silver(spark, path).select(*cols))
    rebuilt = oracle.rows_of_spark(S.build_silver(bronze.filter(F.col("_ingestion_date") <= "2024-05-02"))
                                   .select(*cols))
    assert oracle.diff(merged, rebuilt) == ([], [])


def test_gold_counts_and_sums(spark, workdir, data_root):
    silver = reports.silver(spark, f"{data_root}/odd")
    counts = {r.table_name: r.row_count for r in jobs.build_gold(spark, silver, f"{workdir}/gold").collect()}
    gold = jobs.read_gold(spark, f"{workdir}/gold")
    assert counts == {k: v.count() for k, v in gold.items()}
    assert gold["fact_daily_jobs"].agg(F.sum("job_count")).first()[0] == silver.count()
    per_skill = gold["skill_trends"].groupBy("skill").agg(F.sum("job_count").alias("n"))
    joined = per_skill.join(gold["dim_skills"], "skill")
    assert joined.filter(F.col("n") != F.col("job_count")).count() == 0
    assert gold["job_skills"].groupBy("job_id", "skill_name").count().filter("count > 1").count() == 0


def test_quality_checks_fail_on_bad_input(spark):
    jobs_df = spark.createDataFrame([("a", None), ("a", None)], "job_id string, scraped_at timestamp")
    dim = spark.createDataFrame([], "skill string")
    report = {r.check: (r.observed, r.passed) for r in
              Q.run_quality_checks(spark, jobs_df, dim, "2024-07-01", min_rows=1).collect()}
    assert report == {"jobs_not_empty": (2, True), "no_duplicate_job_ids": (1, False),
                      "skills_extracted": (0, False), "recent_data": (0, False)}
    with pytest.raises(Q.QualityCheckFailed):
        jobs.run_quality_checks(spark, jobs_df, dim, "2024-07-01")
    broken = Q.run_quality_checks(spark, jobs_df, spark.createDataFrame([], "x string").select(
        F.col("x").alias("y")), "2024-07-01")
    assert {r.check for r in broken.collect()} == set(report)


def test_constraints_count_violations(spark):
    from jobtide.sources import jdbc as X
    silver = spark.createDataFrame([("a" * 70, "s", "1"), ("b", "s", None), ("b", "s", "2")],
                                   "job_id string, source string, source_job_id string")
    for c in SILVER_COLUMNS:
        if c not in silver.columns:
            silver = silver.withColumn(c, F.lit(None).cast("string" if c != "scraped_at" else "timestamp"))
    skilled = G.with_skills(silver)
    gold = {"dim_skills": G.dim_skills(skilled), "job_skills": spark.createDataFrame(
                [("zz", "python"), ("zz", "python")], "job_id string, skill_name string"),
            "dim_companies": G.dim_companies(silver), "fact_daily_jobs": G.fact_daily_jobs(silver),
            "skill_trends": G.skill_trends(skilled)}
    got = {r.constraint_name: r.violations for r in Q.check_constraints(X.serving_tables(silver, gold)).collect()}
    assert got["jobs.job_id.max_length"] == 1
    assert got["jobs.source_job_id.not_null"] == 1
    assert got["jobs.primary_key"] == 1
    assert got["job_skills.primary_key"] == 1
    assert got["job_skills.job_id.references"] == 2
    assert got["dim_skills.unique"] == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(oracle.rows_of_spark(reports.dedup_latest(spark, data_dir))
                           + oracle.rows_of_spark(reports.dim_companies(spark, data_dir)))
        assert oracle.diff(results[0], results[1]) == ([], [])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_union_sources_fills_missing_columns(spark):
    a = spark.createDataFrame([("vacancynet", "1", "A")], "source string, source_job_id string, company string")
    b = spark.createDataFrame([("adbazaar", "2", "Kandy")], "source string, source_job_id string, location string")
    rows = B.conform_bronze(B.union_sources(a, b)).orderBy("source").collect()
    assert [(r.source, r.company, r.location) for r in rows] == [("adbazaar", None, "Kandy"), ("vacancynet", "A", None)]


def test_indented_envelope_files_are_read_whole(spark, workdir):
    os.makedirs(f"{workdir}/raw/vacancynet/2024-05-02")
    with open(f"{workdir}/raw/vacancynet/2024-05-02/vacancynet_020000.json", "w", encoding="utf-8") as f:
        f.write(_env([REC, dict(REC, source_job_id="2")]))
    files = R.scan_raw_envelopes(spark, f"{workdir}/raw", "2024-05-02")
    assert [r.file_path for r in files.collect()] == ["vacancynet/2024-05-02/vacancynet_020000.json"]
    assert jobs.ingest_bronze(spark, files, "2024-05-02", f"{workdir}/bronze") == 2


def _card_pages(spark, pages):
    """Made-up result pages of the card board: (page_id, page, scraped_at, titles)."""
    html = "<ul>{}</ul>".format
    card = '<li class="item"><h2>{0}</h2><a href="/ad/x-{1}.html">{0}</a></li>'.format
    return spark.createDataFrame(
        [(i, f"https://adbazaar.example/en/jobs/it-telecom?page={page}",
          html("".join(card(t, n) for n, t in enumerate(titles))), at) for i, page, at, titles in pages],
        "page_id long, url string, html string, scraped_at string")


def _landed_titles(spark, raw):
    rows = R.unnest_records(R.parse_envelopes(R.scan_raw_envelopes(spark, raw)))
    return sorted((r.scraped_at, r.title) for r in rows.collect())


def test_landing_keeps_close_runs_and_replaces_a_run_landed_again(spark, workdir):
    from jobtide import rules
    one, two = "2024-05-02T02:00:00.100000", "2024-05-02T02:00:00.900000"
    category = sorted(rules.CATEGORIES)[0]
    from pyspark.sql import functions as F
    fix = F.regexp_replace("url", "it-telecom", category)
    raw = f"{workdir}/raw"
    both = _card_pages(spark, [(1, 1, one, ["A"]), (2, 1, two, ["B"])]).withColumn("url", fix)
    jobs.land_raw_listings(spark, both, raw)
    assert _landed_titles(spark, raw) == [(one, "A"), (two, "B")]
    fuller = _card_pages(spark, [(1, 1, one, ["A"]), (3, 2, one, ["C"])]).withColumn("url", fix)
    jobs.land_raw_listings(spark, fuller, raw)
    assert _landed_titles(spark, raw) == [(one, "A"), (one, "C"), (two, "B")]


# Made-up, deliberately broken bodies for the test.
BROKEN = ['{"records": []} trailing', '{"records": []}{"records": []}', "{'records': []}", '{"record_count": NaN}',
          '{"records": []},{"records": []}', "[]", ""]


def test_only_one_strict_json_object_is_valid(spark):
    rows = [(f"vacancynet/2024-05-04/{i}.json", body) for i, body in enumerate(BROKEN + ["{}", _env([REC]) + "\n"])]
    valid = [r.valid for r in R.parse_envelopes(_files(spark, rows)).orderBy("file_path").collect()]
    assert valid == [False] * len(BROKEN) + [True, True]


def test_rerun_replaces_the_whole_date(spark, workdir):
    path = f"{workdir}/bronze"
    other = dict(REC, source="adbazaar", source_job_id="9")
    day = "2024-05-02"
    jobs.ingest_bronze(spark, _files(spark, [(f"vacancynet/{day}/a.json", _env([REC])),
                                             (f"adbazaar/{day}/a.json", _env([other]))]), day, path)
    jobs.ingest_bronze(spark, _files(spark, [(f"vacancynet/{day}/a.json", _env([REC, REC]))]), day, path)
    assert [r.source for r in B.scan_bronze(spark, path).collect()] == ["vacancynet"] * 2
    assert jobs.ingest_bronze(spark, _files(spark, []), day, path) == 0
    assert B.scan_bronze(spark, path).count() == 2


def test_failed_write_leaves_the_table_readable(spark, workdir):
    good = spark.createDataFrame([("a", 1)], "k string, n int")
    Y.write_table(good, f"{workdir}/t")
    bad = spark.range(3).select(F.col("id").cast("string").alias("k"),
                                F.raise_error(F.lit("made-up failure")).cast("int").alias("n"))
    for write in (Y.write_table, Y.upsert_table):
        with pytest.raises(Exception, match="made-up failure"):
            write(bad, f"{workdir}/t")
    assert [tuple(r) for r in Y.scan_table(spark, f"{workdir}/t", good.schema, ["k"]).collect()] == [("a", 1)]


def test_posting_that_empties_its_district_appears_once(spark, workdir):
    # Made-up sightings: one posting moves from Kandy to Galle.
    row = {"source": "adbazaar", "source_job_id": "1", "title": "Cook", "company": "", "job_url": "u"}
    rows = [{**row, "location": place, "scraped_at": f"{day}T02:00:00", "_ingestion_date": day}
            for place, day in (("Kandy", "2024-05-01"), ("Galle", "2024-05-02"))]
    bronze = spark.createDataFrame([[r.get(c) for c in BRONZE.names] for r in rows], BRONZE)
    path = f"{workdir}/silver"
    jobs.build_silver(spark, bronze, path, "2024-05-01")
    assert jobs.merge_silver_day(spark, bronze, path, "2024-05-02") == 1
    before = os.listdir(path)
    assert jobs.merge_silver_day(spark, bronze, path, "2024-05-02") == 0
    assert os.listdir(path) == before
    assert [r.district for r in Y.scan_silver(spark, path).collect()] == ["Galle"]


def _sighting(job_id, title, day, **more):
    """A made-up sighting, scraped and ingested on one day of May 2024."""
    row = {"source": "adbazaar", "source_job_id": job_id, "title": title, "company": "A", "job_url": "u", "location": "Kandy",
           "scraped_at": f"2024-05-{day:02d}T02:00:00", "_ingestion_date": f"2024-05-{day:02d}", **more}
    return [row.get(c) for c in BRONZE.names]


def test_stopped_rebuild_never_lets_an_older_sighting_win(spark, workdir, monkeypatch):
    bronze = spark.createDataFrame([_sighting("1", t, d) for d, t in ((1, "one"), (2, "two"), (3, "three"))], BRONZE)
    path = f"{workdir}/silver"
    jobs.build_silver(spark, bronze, path, "2024-05-01")
    write = Y.write_table
    for before in (True, False):  # the rebuild stops in its only write, or right behind it
        def stop(*args):
            if not before:
                write(*args)
            raise RuntimeError("made-up stop")

        monkeypatch.setattr(Y, "write_table", stop)
        with pytest.raises(RuntimeError):
            jobs.build_silver(spark, bronze, path)
        monkeypatch.undo()
        jobs.merge_silver_day(spark, bronze, path, "2024-05-02")
        assert [r.title for r in Y.scan_silver(spark, path).collect()] == ["two" if before else "three"]


def test_stopped_merge_is_repeated(spark, workdir, data_root, monkeypatch):
    bronze = reports.bronze(spark, f"{data_root}/sf0.001")
    path = f"{workdir}/silver"
    jobs.build_silver(spark, bronze.filter(F.col("_ingestion_date") < "2024-05-02"), path)

    def stop(rows, where):
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(Y, "upsert_table", stop)
    with pytest.raises(RuntimeError):
        jobs.merge_silver_day(spark, bronze, path, "2024-05-02")
    monkeypatch.undo()
    assert jobs.merge_silver_day(spark, bronze, path, "2024-05-02") > 0
    cols = [c for c in SILVER_COLUMNS if c != "processed_at"]
    rebuilt = S.build_silver(bronze.filter(F.col("_ingestion_date") <= "2024-05-02")).select(*cols)
    assert oracle.diff(oracle.rows_of_spark(Y.scan_silver(spark, path).select(*cols)),
                       oracle.rows_of_spark(rebuilt)) == ([], [])


def test_readers_open_a_bounded_number_of_changes(spark, workdir):
    path, opened = f"{workdir}/silver", []
    jobs.build_silver(spark, spark.createDataFrame([], BRONZE), path)
    for day in range(1, 21):
        assert jobs.merge_into_silver(spark, spark.createDataFrame([_sighting("1", f"t{day}", day)], BRONZE), path) == 1
        opened.append(len({f.split("/")[-2] for f in Y.scan_silver(spark, path).inputFiles()}))
    assert [r.title for r in Y.scan_silver(spark, path).collect()] == ["t20"] and max(opened) <= 17


def test_sightings_are_added_without_reading_silver(spark, workdir, monkeypatch):
    path = f"{workdir}/silver"
    days = [_sighting("1", "new", 3), _sighting("1", "late", 2), _sighting("1", "new", 3), _sighting("2", "other", 1)]
    jobs.build_silver(spark, spark.createDataFrame([_sighting("1", "old", 1)], BRONZE), path)
    source = f"{workdir}/source"
    for row in days:  # a file, and so a batch, for each
        spark.createDataFrame([row], BRONZE).coalesce(1).write.mode("append").parquet(source)

    def stop(*args):
        raise RuntimeError("read the stored silver")

    monkeypatch.setattr(Y, "scan_stored_silver", stop)
    stream = spark.readStream.schema(BRONZE).option("maxFilesPerTrigger", 1).parquet(source)
    start_silver_upsert(stream, path, f"{workdir}/progress", now="2024-06-01").awaitTermination()
    monkeypatch.undo()
    assert sorted(r.title for r in Y.scan_silver(spark, path).collect()) == ["new", "other"]


def _same_gold(spark, root, bronze):
    """Whether stored gold equals gold built from scratch; returns the rows of each table."""
    rebuilt = jobs.gold_frames(G.with_skills(S.build_silver(bronze)))
    for name, df in jobs.read_gold(spark, root).items():
        assert oracle.diff(oracle.rows_of_spark(df), oracle.rows_of_spark(rebuilt[name])) == ([], []), name
    return {name: df.count() for name, df in rebuilt.items()}


def test_merged_gold_equals_a_rebuild(spark, workdir, data_root):
    bronze = reports.bronze(spark, f"{data_root}/odd")
    old = bronze.filter(F.col("_ingestion_date") < "2024-05-02")
    silver, gold = f"{workdir}/silver", f"{workdir}/gold"
    jobs.build_silver(spark, old, silver)
    before = {r.table_name: r.row_count for r in jobs.build_gold(spark, Y.scan_silver(spark, silver), gold).collect()}
    report = {r.table_name: r for r in jobs.merge_gold_day(spark, bronze, silver, gold, "2024-05-02").collect()}
    counts = _same_gold(spark, gold, bronze.filter(F.col("_ingestion_date") <= "2024-05-02"))
    assert counts == {n: r.row_count for n, r in report.items()}
    assert all(r.row_count == before[n] + r.inserted - r.deleted for n, r in report.items())
    assert report["fact_daily_jobs"].inserted and report["fact_daily_jobs"].deleted
    again = jobs.merge_gold_day(spark, bronze, silver, gold, "2024-05-02").collect()
    assert {r.table_name: tuple(r)[1:] for r in again} == {n: (c, 0, 0, 0) for n, c in counts.items()}


def test_gold_merge_that_stops_is_repeated(spark, workdir, monkeypatch):
    # One posting changes its title, day, week, district and employer; the only one naming Java goes, one stays in its old week.
    rows = [_sighting("1", "Java SQL", 1), _sighting("2", "SQL", 1, company=None), _sighting("3", "Rust", 2, category="it"),
            _sighting("1", "Python SQL", 14, location="Galle", company="B"), _sighting("4", "Rust", 14, scraped_at="yesterday")]
    bronze = spark.createDataFrame(rows, BRONZE)
    silver, gold = f"{workdir}/silver", f"{workdir}/gold"
    jobs.build_silver(spark, bronze.filter("_ingestion_date < '2024-05-14'"), silver)
    jobs.build_gold(spark, Y.scan_silver(spark, silver), gold)
    upsert, written = Y.upsert_table, []

    def stop_at_third(changes, where):
        if len(written) == 2:
            raise RuntimeError("made-up stop")
        written.append(where)
        upsert(changes, where)

    monkeypatch.setattr(Y, "upsert_table", stop_at_third)
    with pytest.raises(RuntimeError):
        jobs.merge_gold_day(spark, bronze, silver, gold, "2024-05-14")
    monkeypatch.undo()
    jobs.merge_gold_day(spark, bronze, silver, gold, "2024-05-14")
    _same_gold(spark, gold, bronze)
    skills = {r.skill: (r.job_count, r.last_seen and r.last_seen.day) for r in Y.scan_gold(spark, gold, "dim_skills").collect()}
    assert skills == {"sql": (2, 14), "python": (1, 14), "rust": (2, 2)}


def test_batch_and_streamed_bronze_are_read_together(spark, workdir):
    from jobtide.streaming.bronze_stream import start_bronze_ingest
    spark.createDataFrame([("vacancynet/2024-05-01/a.json", _env([REC])), ("vacancynet/2024-05-01/b.json", "{")],
                          RAW_FILES).write.parquet(f"{workdir}/in")
    for _ in range(2):  # the second start finds nothing new
        stream = spark.readStream.schema(RAW_FILES).parquet(f"{workdir}/in")
        start_bronze_ingest(stream, f"{workdir}/b", f"{workdir}/bad", f"{workdir}/ck").awaitTermination()
    files = _files(spark, [("vacancynet/2024-05-02/a.json", _env([dict(REC, source_job_id="2")]))])
    jobs.ingest_bronze(spark, files, "2024-05-02", f"{workdir}/b")
    assert sorted(r.source_job_id for r in B.scan_bronze(spark, f"{workdir}/b").collect()) == ["1", "2"]
    assert spark.read.parquet(f"{workdir}/bad").count() == 1


def test_stream_stopped_between_its_writes_ends_with_the_same_rows(spark, workdir, monkeypatch):
    from jobtide.streaming import bronze_stream
    # Made-up envelopes for the test; every third one is deliberately truncated.
    rows = [(f"vacancynet/2024-05-0{i}/a.json", _env([dict(REC, source_job_id=str(i))]) if i % 3 else "{") for i in range(1, 7)]
    spark.createDataFrame(rows, RAW_FILES).repartition(3).write.parquet(f"{workdir}/in")

    def run():
        stream = spark.readStream.schema(RAW_FILES).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/in")
        bronze_stream.start_bronze_ingest(stream, f"{workdir}/b", f"{workdir}/bad", f"{workdir}/ck").awaitTermination()

    def stop(parsed):
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(bronze_stream, "quarantine_from_files", stop)
    with pytest.raises(Exception, match="made-up stop"):
        run()
    monkeypatch.undo()
    run()
    assert sorted(r.source_job_id for r in B.scan_bronze(spark, f"{workdir}/b").collect()) == ["1", "2", "4", "5"]
    assert sorted(r.file_path for r in spark.read.parquet(f"{workdir}/bad").collect()) == [rows[2][0], rows[5][0]]


def test_records_with_an_empty_source_are_kept(spark, workdir):
    from jobtide.streaming.bronze_stream import start_bronze_ingest
    day, records = "2024-05-02", [dict(REC, source=""), REC, dict(REC, source="a/b=c")]
    files = _files(spark, [(f"vacancynet/{day}/a.json", _env(records))])
    for _ in range(2):
        assert jobs.ingest_bronze(spark, files, day, f"{workdir}/b") == 3
        assert sorted(r.source for r in B.scan_bronze(spark, f"{workdir}/b", day).collect()) == ["", "a/b=c", "vacancynet"]
    assert jobs.ingest_bronze(spark, _files(spark, [(f"vacancynet/{day}/a.json", _env([REC]))]), day, f"{workdir}/b") == 1
    assert [r.source for r in B.scan_bronze(spark, f"{workdir}/b").collect()] == ["vacancynet"]
    files.write.parquet(f"{workdir}/in")
    stream = spark.readStream.schema(RAW_FILES).parquet(f"{workdir}/in")
    start_bronze_ingest(stream, f"{workdir}/s", f"{workdir}/bad", f"{workdir}/ck").awaitTermination()
    assert sorted(r.source for r in B.scan_bronze(spark, f"{workdir}/s").collect()) == ["", "a/b=c", "vacancynet"]


def test_edge_texts(spark):
    from jobtide import functions as J
    from jobtide.sources import markup
    rows = spark.createDataFrame([("2024-01-01T02:00Z",), ("2024-01-01T02:00:00\n",), ("2024-01-01 02:00+02:00",)], "t string")
    got = [str(r[0]) for r in rows.select(J.parse_scraped_at("t").cast("string")).collect()]
    assert got == ["2024-01-01 02:00:00", "None", "2024-01-01 00:00:00"]
    page = '<table class="tb"><tr><![foo[x]]><td><a href="?VacancyID=7">A</a></td><td>B</td><td></td><td></td></tr></table>'
    assert [r[1:4] for r in markup.table_rows(page, "h")] == [("7", "A", "B")]


def test_backfill_stopped_before_recording_progress(spark, workdir, monkeypatch):
    files = _files(spark, [(f"vacancynet/2024-05-0{d}/a.json", _env([REC] * d)) for d in (1, 2, 3)])
    args = (spark, files, "2024-05-01", "2024-05-03", f"{workdir}/b", f"{workdir}/p", 1)
    write, calls = B.write_bronze, []

    def stop_after_second(rows, path):
        calls.append(write(rows, path))
        if len(calls) == 2:
            raise RuntimeError("made-up stop")

    monkeypatch.setattr(B, "write_bronze", stop_after_second)
    with pytest.raises(RuntimeError):
        jobs.backfill_bronze(*args)
    monkeypatch.undo()
    statuses = {r.run_date: (r.status, r.rows_written) for r in jobs.backfill_bronze(*args).collect()}
    assert statuses == {f"2024-05-0{d}": ("written", d) for d in (1, 2, 3)}
    assert B.scan_bronze(spark, f"{workdir}/b").count() == 6


def test_rebuild_from_pages_replaces_every_layer(spark, data_root, workdir):
    pages = reports.pages(spark, f"{data_root}/sf0.001")
    layers = [f"{workdir}/{name}" for name in ("bronze", "silver", "gold")]

    def rebuild(some, name):
        count = jobs.rebuild_from_pages(spark, some, f"{workdir}/{name}", *layers)
        rows = {r.job_id: (r.title, r.scraped_at) for r in Y.scan_silver(spark, layers[1]).collect()}
        assert count == len(rows)
        return rows, B.scan_bronze(spark, layers[0]).count()

    landed = reports.scrape_report(spark, f"{data_root}/sf0.001").agg({"listings": "sum"}).first()[0]
    all_rows, sightings = rebuild(pages, "raw-1")
    assert all_rows and sightings == landed
    assert rebuild(pages, "raw-2") == (all_rows, landed)
    last = pages.agg({"scraped_at": "max"}).first()[0]
    fewer, left = rebuild(pages.filter(F.col("scraped_at") < last[:10]), "raw-3")
    assert left < landed and fewer.keys() <= all_rows.keys()
    assert jobs.read_gold(spark, layers[2])["fact_daily_jobs"].agg({"job_count": "sum"}).first()[0] == len(fewer)
    with pytest.raises(ValueError):
        rebuild(pages, "raw-1")
