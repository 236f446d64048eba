"""Hospital detail pages: the contact card above the map and the titled cards below it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetsift.functions.text import after_last_colon, mailto_address, pairs_to_entries, strip, strip_all
from vetsift.sources.pages import detail_captures, is_loaded
from vetsift.sources.tables import once_per_capture

# Card titles the export reads; other cards (such as awards) are ignored.
VETS_TITLE = "Veterinarians"
SPECIES_TITLE = "Species Treated"
HOURS_TITLE = "Hospital Hours"
MISSION_TITLE = "Mission"


def detail_pages(captures: DataFrame, dedup: bool = True) -> DataFrame:
    """Loaded detail captures with their page facts: capture_id, entry_id, run_id, fetched_at,
    listed_name, hospital (listed name stripped), page, cards (``cards()``) and used (the cards
    read before an hours table with a short row). Cards are computed once per page and then
    referred to by name."""
    df = detail_captures(captures.filter((F.col("kind") == "detail") & is_loaded(captures))).drop("kind").withColumn("hospital", strip("listed_name"))
    df = df.withColumn("cards", cards()).withColumn("used", used_of(F.col("cards")))
    return once_per_capture(df) if dedup else df


def has_contact(page="page") -> Column:
    """Whether the above-map section holds a card body (the contact card)."""
    p = F.col(page) if isinstance(page, str) else page
    return p["above"] & (p["card_bodies"] > 0)


def good_page(page="page") -> Column:
    """A page extraction can use: a contact card above the map and a section below it."""
    p = F.col(page) if isinstance(page, str) else page
    return F.coalesce(has_contact(p) & p["below"], F.lit(False))


def social_ok(page="page") -> Column:
    """Every social link of the contact card has an href."""
    p = F.col(page) if isinstance(page, str) else page
    return F.forall(F.coalesce(p["socials"], F.array()), lambda s: s["href"].isNotNull())


def cards(page="page") -> Column:
    """Cards below the map with stripped titles (``N/A`` without a header), their position,
    whether they hold hours and whether those hours have a row of fewer than two cells."""
    p = F.col(page) if isinstance(page, str) else page
    return F.transform(
        p["cards"],
        lambda c, i: F.struct(
            (i + 1).alias("pos"),
            F.coalesce(strip(c["title"]), F.lit("N/A")).alias("title"),
            c["rows"].alias("rows"),
            c["items"].alias("items"),
            c["paragraph"].alias("paragraph"),
            F.coalesce(
                (strip(c["title"]) == HOURS_TITLE)
                & F.exists(F.coalesce(c["rows"], F.array()), lambda r: F.size(r) < 2),
                F.lit(False),
            ).alias("bad_hours"),
        ),
    )


def used_of(cs: Column) -> Column:
    """Cards up to the first hours card with a short row; the ones after it are never read."""
    bad = F.array_min(F.transform(cs, lambda c: F.when(c["bad_hours"], c["pos"])))
    return F.filter(cs, lambda c: bad.isNull() | (c["pos"] < bad))


def last_titled(cs: Column, title: str) -> Column:
    """The last card of a title, or NULL."""
    return F.try_element_at(F.filter(cs, lambda c: c["title"] == title), F.lit(-1))


def hours_pairs(card: Column) -> Column:
    """Day and hours pairs of an hours card's first table, before repeated days are merged."""
    return F.transform(
        card["rows"],
        lambda r: F.struct(
            strip(F.try_element_at(r, F.lit(1))).alias("key"),
            strip(F.try_element_at(r, F.lit(2))).alias("value"),
        ),
    )


def contact_fields(page="page") -> list[Column]:
    """Website, phone and email of the contact card, ``N/A`` where absent."""
    p = F.col(page) if isinstance(page, str) else page
    return [
        F.coalesce(strip(p["website_href"]), F.lit("N/A")).alias("website"),
        F.coalesce(after_last_colon(p["phone_text"]), F.lit("N/A")).alias("phone"),
        F.coalesce(mailto_address(F.try_element_at(p["mail_hrefs"], F.lit(1))), F.lit("N/A")).alias("email"),
    ]


def contact_details(captures: DataFrame) -> DataFrame:
    """One row per loaded detail page with a contact card: website, phone, email."""
    df = detail_pages(captures, dedup=False).filter(has_contact())
    return once_per_capture(df.select("capture_id", *contact_fields()))


def social_entries(page="page") -> Column:
    """Label to address entries of the contact card's social links: first position, last URL."""
    p = F.col(page) if isinstance(page, str) else page
    pairs = F.transform(
        p["socials"], lambda s: F.struct(strip(s["label"]).alias("key"), strip(s["href"]).alias("value"))
    )
    return pairs_to_entries(pairs)


def social_links(captures: DataFrame) -> DataFrame:
    """One row per distinct social label of a detail page: first position, last address."""
    df = detail_pages(captures, dedup=False).filter(has_contact() & social_ok())
    df = df.select("capture_id", F.posexplode(social_entries()).alias("p", "e"))
    out = df.select(
        "capture_id", F.col("e")["key"].alias("label"), (F.col("p") + 1).cast("int").alias("label_pos"),
        F.col("e")["value"].alias("url"),
    )
    return out.dropDuplicates(["capture_id", "label"])


def detail_cards(captures: DataFrame) -> DataFrame:
    """One row per card below the map, in page order, with its stripped title."""
    df = detail_pages(captures, dedup=False).filter(F.col("page")["below"])
    df = df.select("capture_id", F.explode("cards").alias("c"))
    out = df.select("capture_id", F.col("c")["pos"].cast("int").alias("card_pos"), F.col("c")["title"].alias("title"))
    return out.dropDuplicates(["capture_id", "card_pos"])


def card_list(cs: Column, title: str) -> Column:
    """Stripped items of the list that follows the last card of a title; ``[]`` when no list
    follows it; NULL when there is no such card."""
    card = last_titled(cs, title)
    return F.when(card.isNotNull(), F.coalesce(strip_all(card["items"]), F.array().cast("array<string>")))


def card_lists(captures: DataFrame) -> DataFrame:
    """Veterinarian and species lists of each detail page with a section below the map."""
    df = detail_pages(captures, dedup=False).filter(F.col("page")["below"])
    out = df.select(
        "capture_id",
        card_list(F.col("used"), VETS_TITLE).alias("veterinarians"),
        card_list(F.col("used"), SPECIES_TITLE).alias("species"),
    )
    return once_per_capture(out)


def hours_entries(cs="cards") -> Column:
    """Opening hours of the last hours card as ordered day to hours entries (a repeated day keeps
    its first position and its last hours); NULL when any hours card has a short row or the last
    one has no table."""
    cs = F.col(cs) if isinstance(cs, str) else cs
    hours = F.filter(cs, lambda c: c["title"] == HOURS_TITLE)
    last = F.try_element_at(hours, F.lit(-1))
    broken = F.exists(hours, lambda c: c["bad_hours"])
    return F.when(~broken & last["rows"].isNotNull(), pairs_to_entries(hours_pairs(last)))


def hospital_hours(captures: DataFrame) -> DataFrame:
    """One row per distinct day of each detail page's opening hours."""
    df = detail_pages(captures, dedup=False).filter(F.col("page")["below"])
    df = df.select("capture_id", F.posexplode(hours_entries()).alias("p", "e"))
    out = df.select(
        "capture_id", F.col("e")["key"].alias("day"), (F.col("p") + 1).cast("int").alias("day_pos"),
        F.col("e")["value"].alias("hours"),
    )
    return out.dropDuplicates(["capture_id", "day"])


def mission_text(captures: DataFrame) -> DataFrame:
    """The mission statement of each detail page with a mission card."""
    df = detail_pages(captures, dedup=False).filter(F.col("page")["below"])
    card = last_titled(F.col("used"), MISSION_TITLE)
    df = df.select("capture_id", card.alias("c")).filter(F.col("c").isNotNull())
    out = df.select("capture_id", F.coalesce(strip(F.col("c")["paragraph"]), F.lit("N/A")).alias("mission"))
    return once_per_capture(out)


_CLOCK = r"^(\d{1,2}):(\d{2}) (AM|PM) - (\d{1,2}):(\d{2}) (AM|PM)$"


def _clock_minutes(h: Column, m: Column, half: Column) -> Column:
    valid = (h >= 1) & (h <= 12) & (m <= 59)
    return F.when(valid, (h % 12 + F.when(half == "PM", 12).otherwise(0)) * 60 + m)


def open_minutes(hours: Column) -> Column:
    """Minutes open for one day's hours text: ``Closed`` 0, ``24 Hours`` 1440, ``h:mm AM - h:mm PM``
    the span (overnight spans wrap); anything else NULL."""
    def part(i):
        return F.regexp_extract(hours, _CLOCK, i)

    matched = hours.rlike(_CLOCK)
    start = _clock_minutes(part(1).cast("int"), part(2).cast("int"), part(3))
    end = _clock_minutes(part(4).cast("int"), part(5).cast("int"), part(6))
    span = end - start
    span = F.when(span <= 0, span + 1440).otherwise(span)
    return (
        F.when(hours == "Closed", F.lit(0))
        .when(hours == "24 Hours", F.lit(1440))
        .when(matched, span)
    )


def weekly_open_hours(captures: DataFrame) -> DataFrame:
    """Days, unknown days and minutes open per week from each detail page's hours table."""
    df = detail_pages(captures, dedup=False).filter(F.col("page")["below"])
    last = last_titled(F.col("cards"), HOURS_TITLE)
    df = df.select("capture_id", last["rows"].alias("rows")).filter(
        F.col("rows").isNotNull() & F.forall("rows", lambda r: F.size(r) >= 2)
    )
    days = pairs_to_entries(hours_pairs(F.struct(F.col("rows").alias("rows"))))
    minutes = F.transform(days, lambda e: open_minutes(e["value"]))
    out = df.select(
        "capture_id",
        F.size(days).cast("int").alias("days"),
        F.size(F.filter(minutes, lambda m: m.isNull())).cast("int").alias("unknown_days"),
        F.aggregate(minutes, F.lit(0), lambda acc, m: acc + F.coalesce(m, F.lit(0))).cast("int").alias("open_minutes"),
    )
    return once_per_capture(out)


def detail_record(page="page", cards_col="cards", used_col="used") -> list[Column]:
    """Every field a detail page writes, NULL where it writes nothing, with an error marker.

    Fields are written in page order and an error stops the page: a page without a contact card
    writes nothing; a social link without an href keeps website, phone and email; a missing
    below-map section keeps the contact fields; an hours table with a short row keeps the fields
    of the cards before it.
    """
    p = F.col(page) if isinstance(page, str) else page
    contact = F.coalesce(has_contact(p), F.lit(False))
    socials_ok = contact & social_ok(p)
    below_ok = socials_ok & F.coalesce(p["below"], F.lit(False))
    broken = F.coalesce(F.exists(F.col(cards_col), lambda c: c["bad_hours"]), F.lit(False))
    cs = F.col(used_col)
    hours_card = last_titled(cs, HOURS_TITLE)
    mission_card = last_titled(cs, MISSION_TITLE)
    error = (
        F.when(~contact, F.lit("no contact card above the map"))
        .when(~socials_ok, F.lit("social link without href"))
        .when(~below_ok, F.lit("no section below the map"))
        .when(broken, F.lit("hours row with fewer than two cells"))
    )
    website, phone, email = contact_fields(p)
    return [
        error.alias("error"),
        F.when(contact, website).alias("website"),
        F.when(contact, phone).alias("phone"),
        F.when(contact, email).alias("email"),
        F.when(socials_ok, social_entries(p)).alias("social"),
        F.when(below_ok, card_list(cs, VETS_TITLE)).alias("veterinarians"),
        F.when(below_ok, card_list(cs, SPECIES_TITLE)).alias("species"),
        F.when(
            below_ok & hours_card.isNotNull(),
            F.coalesce(pairs_to_entries(hours_pairs(hours_card)), F.array().cast("array<struct<key:string,value:string>>")),
        ).alias("hours"),
        F.when(below_ok & mission_card.isNotNull(), F.coalesce(strip(mission_card["paragraph"]), F.lit("N/A"))).alias("mission"),
    ]


def parse_detail_pages(captures: DataFrame) -> DataFrame:
    """One row per loaded detail page: contact, social, staff, species, hours and mission fields
    (NULL where the page wrote nothing) and an error marker (NULL for a clean page)."""
    df = detail_pages(captures, dedup=False)
    out = df.select("capture_id", "entry_id", "run_id", "fetched_at", "listed_name", *detail_record())
    return once_per_capture(out)
