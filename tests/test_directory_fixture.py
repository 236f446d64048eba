"""One city end to end: a search page and a detail page to the 16-column export."""

from pyspark.sql import functions as F

from pages import CAPTURES_DDL, DETAIL_OAK, LEDGER_DDL, SEARCH_OFALLON, capture, ledger_row
from vetsift.operators import attempts, details, search
from vetsift.plans import directory


def _tables(spark):
    caps = spark.createDataFrame(
        [
            capture(1, 7, "r1", "search", SEARCH_OFALLON, 0),
            capture(2, 7, "r1", "detail", DETAIL_OAK, 5, listed_name="Oak Vet "),
            capture(2, 7, "r1", "detail", DETAIL_OAK, 5, listed_name="Oak Vet "),
            capture(3, 7, "r1", "detail", "<html><p>Elm Clinic</p></html>", 6, listed_name="Elm Clinic"),
        ],
        CAPTURES_DDL,
    )
    ledger = spark.createDataFrame([ledger_row(7, "o'fallon", "IL", "")], LEDGER_DDL)
    return caps, ledger


def test_export_matches_worked_example(spark):
    caps, ledger = _tables(spark)
    rows = {r["pos"]: r.asDict() for r in directory.build_directory(caps, ledger).collect()}
    assert sorted(rows) == [1, 2, 3]
    oak, elm, oak2 = rows[1], rows[2], rows[3]
    assert (oak["State"], oak["City"], oak["Name"]) == ("IL", "O'Fallon", "Oak Vet")
    assert oak["Address"] == "1 Oak St"
    assert oak["Phone"] == "555-0199"
    assert (oak["Latitude"], oak["Longitude"], oak["Distance"], oak["Practice"]) == ("38.6", "-89.9", "0.9", "general")
    assert oak["Website"] == "https://oak.example.com"
    assert oak["Email"] == "hi@oak.example.com"
    assert oak["Social Media"] == "{'Blog': 'https://example.com/new'}"
    assert oak["Veterinarians"] == "Dr. Ash; Dr. Birch"
    assert oak["Species Treated"] == "Cats; Dogs"
    assert oak["Hospital Hours"] == "{'Mon': '8-5', 'Sun': 'Closed'}"
    assert oak["Mission"] == "Care & comfort."
    assert elm["Address"] is None and elm["Phone"] == "555-0101"
    assert (elm["Latitude"], elm["Website"], elm["Mission"]) == ("N/A", "N/A", "N/A")
    assert (elm["Social Media"], elm["Veterinarians"], elm["Hospital Hours"]) == ("", "", "{}")
    assert oak2["Address"] == "9 Far Rd" and oak2["Phone"] == "555-0102" and oak2["Website"] == "N/A"


def test_outcome_and_orphans(spark):
    caps, _ = _tables(spark)
    out = attempts.city_outcomes(caps).collect()
    assert [(r.status, r.reason, r.attempts) for r in out] == [("added", "results", 1)]
    matched = {r.capture_id: r.matched_pos for r in attempts.match_details(caps).collect()}
    assert matched == {2: 1, 3: 2}


def test_listing_and_links(spark):
    caps, _ = _tables(spark)
    names = [(r.list_pos, r.name) for r in search.listing_names(caps).orderBy("list_pos").collect()]
    assert names == [(1, "Oak Vet"), (2, "Elm Clinic")]
    links = {r.list_pos: (r.link_pos, r.exact) for r in search.resolve_listing_links(caps).collect()}
    assert links == {1: (1, True), 2: (2, True)}


def test_detail_fields(spark):
    caps, _ = _tables(spark)
    c = details.contact_details(caps).filter("capture_id = 2").collect()[0]
    assert (c.website, c.phone, c.email) == ("https://oak.example.com", "555-0199", "hi@oak.example.com")
    social = [(r.label, r.label_pos, r.url) for r in details.social_links(caps).collect()]
    assert social == [("Blog", 1, "https://example.com/new")]
    titles = [r.title for r in details.detail_cards(caps).filter("capture_id = 2").orderBy("card_pos").collect()]
    assert titles == ["Veterinarians", "Species Treated", "Hospital Hours", "Mission", "Awards"]
    hours = [(r.day, r.day_pos, r.hours) for r in details.hospital_hours(caps).orderBy("day_pos").collect()]
    assert hours == [("Mon", 1, "8-5"), ("Sun", 2, "Closed")]
    assert details.mission_text(caps).filter("capture_id = 2").collect()[0].mission == "Care & comfort."


def test_export_listing_counts_rows(spark):
    caps, ledger = _tables(spark)
    rows = directory.export_listing(caps, ledger).collect()
    assert [(r.file_name, r.row_count) for r in rows] == [("o'fallon_IL_20240301_090000_7_r1.xlsx", 3)]


def test_copies_do_not_change_results(spark):
    caps, ledger = _tables(spark)
    doubled = caps.unionByName(caps)
    a = directory.build_directory(caps, ledger).orderBy("pos").collect()
    b = directory.build_directory(doubled, ledger).orderBy("pos").collect()
    assert a == b
    assert details.parse_detail_pages(doubled).count() == 2
    assert search.search_locations(doubled).select(F.count("*")).first()[0] == 3


def test_weekly_minutes(spark):
    rows = "".join(
        f"<tr><td>{d}</td><td>{h}</td></tr>"
        for d, h in [("Mon", "8:00 AM - 6:00 PM"), ("Tue", "Closed"), ("Wed", "24 Hours"),
                     ("Thu", "10:00 PM - 2:00 AM"), ("Fri", "By appointment"), ("Mon", "12:00 AM - 12:00 PM")]
    )
    page = (
        '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body"></div></div>'
        '<div id="HospitalLocatorDetailsBelowMap"><div class="card"><div class="card-header">Hospital Hours</div>'
        f"<table>{rows}</table></div></div>"
    )
    caps = spark.createDataFrame([capture(1, 1, "r", "detail", page, 0, listed_name="x")], CAPTURES_DDL)
    r = details.weekly_open_hours(caps).first()
    assert (r.days, r.unknown_days, r.open_minutes) == (5, 1, 720 + 0 + 1440 + 240)


def test_links_match_by_substring_and_mismatches(spark):
    html = (
        '<div class="hospital-locator">You are here<div id="hospitalLocatorResultsList">'
        '<a class="recno-lookup"><strong>Oak Vet Clinic</strong></a>'
        '<a class="recno-lookup"><strong>Oak Vet</strong></a>'
        '<a class="recno-lookup"><strong>Dr. &quot;Paws&quot; Place</strong></a>'
        "</div></div>"
        '<script>var locations = [{"name": "Your Location"}, {"name": "Oak Vet"}, {"name": " Birch "}];</script>'
    )
    caps = spark.createDataFrame([capture(1, 1, "r", "search", html, 0)], CAPTURES_DDL)
    links = sorted((r.list_pos, r.name, r.link_pos, r.exact) for r in search.resolve_listing_links(caps).collect())
    assert links == [(1, "Oak Vet Clinic", 1, True), (2, "Oak Vet", 1, False), (3, 'Dr. "Paws" Place', 3, True)]
    mism = sorted((r.name, r.side) for r in search.listing_json_mismatch(caps).collect())
    assert mism == [("Birch", "data_only"), ('Dr. "Paws" Place', "list_only"), ("Oak Vet Clinic", "list_only")]


def test_repeated_json_key_keeps_last_value(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    html = (
        '<div class="hospital-locator">You are here<div id="hospitalLocatorResultsList"></div></div>'
        '<script>var locations = [{"name": "Oak", "phone": "1", "phone": "2"}];</script>'
    )
    caps = spark.createDataFrame([capture(1, 1, "r", "search", html, 0)], CAPTURES_DDL)
    rows = search.search_locations(caps).collect()
    assert [(r.name, r.phone) for r in rows] == [("Oak", "2")]
