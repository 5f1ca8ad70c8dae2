"""Listing extraction, crawl scope and the card-board page cutoff."""

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from jobtide.sources import listings as L
from jobtide.sources import markup

# Made-up listing pages for the test.
TABLE_PAGE = """<table class="wide tb">
  <tr><th>Title</th><th>Company</th><th>Opens</th><th>Closes</th></tr>
  <tr><td><a href="/v.jsp?VacancyID=1001"> Sr. Dev </a></td><td>A &amp; B PLC</td><td></td><td></td></tr>
  <tr><td>No link</td><td>X</td><td></td><td></td></tr>
  <tr><td><a href="/v.jsp?VacancyID=1002">Too few cells</a></td><td>X</td></tr>
</table>
<table class="tbx"><tr><td><a href="/v.jsp?VacancyID=9">Not tb</a></td><td>X</td><td></td><td></td></tr></table>"""

CARD_PAGE = """<ul>
  <li class="ad-item"><a href="/en/ad/qa-77.html"><h2>QA Eng</h2></a><span class="ad-location">Negombo</span></li>
  <li class="items"><a href="/en/ad/clerk"><div class="title">Senior <b>Clerk</b></div></a></li>
  <li class="item"><h3>No link</h3></li>
  <li><a href="/about"><h2>Not a card</h2></a></li>
</ul>"""

TABLE_URL = "https://www.vacancynet.example/applicant/vacancybyfunctionalarea.jsp?FA="
CARD_URL = "https://adbazaar.example/en/jobs/"


def test_markup_rules():
    assert markup.table_rows(TABLE_PAGE, "https://www.vacancynet.example") == [
        (0, "1001", "Sr. Dev", "A & B PLC", "https://www.vacancynet.example/v.jsp?VacancyID=1001")]
    assert markup.card_rows(CARD_PAGE, "https://adbazaar.example") == [
        (0, "77", "QA Eng", "Negombo", "https://adbazaar.example/en/ad/qa-77.html"),
        (1, "/en/ad/clerk", "SeniorClerk", "", "https://adbazaar.example/en/ad/clerk")]


def test_nested_and_script_text():
    html = ('<table class="tb"><tr><td><a href="x?VacancyID=5">A<!-- c --> <script>no</script>B</a>'
            '<table><tr><td>in</td></tr></table></td><td>Co</td><td></td></tr></table>')
    rows = markup.table_rows(html, "h")
    # The outer row has four td descendants counting the nested one; the inner row has one.
    assert rows == [(0, "5", "AB", "in", "x?VacancyID=5")]


def test_parsed_trees_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        markup.table_rows(TABLE_PAGE, "h")
        markup.card_rows(CARD_PAGE, "h")
        assert not any(isinstance(x, markup.Element) for x in gc.get_objects())
    finally:
        gc.enable()


def test_pages_are_parsed_a_few_at_a_time():
    names = [f.name for f in L.PAGE_FIELDS.fields]
    rows = [dict.fromkeys(names) | {"page_id": i, "layout": "card", "html": CARD_PAGE if i % 2 else None} for i in range(150)]
    out = list(L._parse_batches("h", "h")([pa.RecordBatch.from_pylist(rows)]))
    assert [x for batch in out for x in batch.column("page_id").to_pylist()] == list(range(150))
    assert [x for batch in out for x in batch.column("listings").to_pylist()] == [None, 2] * 75
    assert max(batch.num_rows for batch in out) <= L.PAGES_AT_ONCE


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, scraped_at string")


def test_extract_through_spark(spark):
    pages = _pages(spark, [
        (1, TABLE_URL + "1", TABLE_PAGE, "2024-05-02T02:00:00"),
        (2, CARD_URL + "sales?page=1", CARD_PAGE, "2024-05-02T02:10:00"),
        (3, TABLE_URL + "2", None, "2024-05-02T02:00:00"),
    ])
    t = L.extract_table_listings(pages).collect()
    assert [(r.source_job_id, r.title, r.company, r.functional_area_id) for r in t] == [
        ("1001", "Sr. Dev", "A & B PLC", "1")]
    assert t[0].job_url == "https://www.vacancynet.example/v.jsp?VacancyID=1001"
    c = L.extract_card_listings(pages).orderBy("title").collect()
    assert [(r.source_job_id, r.title, r.location, r.company, r.category) for r in c] == [
        ("77", "QA Eng", "Negombo", "", "sales"), ("/en/ad/clerk", "SeniorClerk", "", "", "sales")]


def test_select_listing_pages(spark):
    pages = _pages(spark, [
        (1, TABLE_URL + "15", None, "s"), (2, TABLE_URL + "3", "x", "s"),
        (3, CARD_URL + "marketing?page=4", "x", "s"), (4, CARD_URL + "driving?page=1", "x", "s"),
        (5, CARD_URL + "marketing?page=0", "x", "s"), (6, "https://adbazaar.example/about", "x", "s"),
        (7, TABLE_URL.upper() + "1", "x", "s"),
    ])
    rows = {r.page_id: r for r in L.select_listing_pages(pages).collect()}
    assert sorted(rows) == [1, 3]
    assert (rows[1].source, rows[1].functional_area_id, rows[1].page) == ("vacancynet", "15", 1)
    assert (rows[3].source, rows[3].category, rows[3].page) == ("adbazaar", "marketing", 4)


def _card(n):
    items = "".join(f'<li class="item"><a href="/en/ad/x-{n}{i}.html"><h2>T{i}</h2></a></li>' for i in range(n))
    return f"<ul>{items}</ul>"


def test_page_cutoff(spark):
    def run(counts):
        rows = []
        for page, n in enumerate(counts, start=1):
            rows.append((page, CARD_URL + f"sales?page={page}", None if n is None else _card(n), "run"))
        kept = L.listing_page_cutoff(_pages(spark, rows)).orderBy("page").collect()
        return [(r.page, r.listings) for r in kept]
    assert run([2, 0, 4]) == [(1, 2)]
    assert run([2, None, 4]) == []
    assert run([2, 0, None]) == [(1, 2)]
    assert run([2, 3, 4, 5]) == [(1, 2), (2, 3), (3, 4)]


def test_scrape_report(spark):
    first, second = "2024-05-02T02:10:00", "2024-05-03T02:10:00"
    found = L.scrape_report(_pages(spark, [
        (1, CARD_URL + "sales?page=1", CARD_PAGE, first), (2, CARD_URL + "sales?page=2", "<p></p>", first),
        (3, CARD_URL + "sales?page=3", CARD_PAGE, first),  # behind an empty page, so not landed
        (4, CARD_URL + "engineering?page=1", None, second), (5, CARD_URL + "cooking?page=1", CARD_PAGE, first),
        (6, TABLE_URL + "1", TABLE_PAGE, first), (7, TABLE_URL + "2", None, first)])).collect()
    assert len(found) == 15
    rows = {(r.source, r.scraped_at, r.section): tuple(r)[3:] for r in found}
    assert {key: row for key, row in rows.items() if any(row)} == {
        ("adbazaar", first, "sales"): (3, 0, 1, 2, None), ("adbazaar", second, "sales"): (0, 0, 0, 0, 2),
        ("adbazaar", second, "engineering"): (1, 1, 0, 0, 0),
        ("vacancynet", first, "1"): (1, 0, 0, 1, None), ("vacancynet", first, "2"): (1, 1, 0, 0, None)}
