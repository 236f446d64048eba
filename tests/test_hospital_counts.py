"""Per-hospital counts over detail pages: species, veterinarians, social labels, email domains."""

from pages import CAPTURES_DDL, LEDGER_DDL, capture, ledger_row
from vetsift.operators import reports


def page(vets, species, socials, mail):
    links = "".join(f'<li><a href="https://{s.lower()}.example/x">{s}</a></li>' for s in socials)
    return (
        '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body">'
        f'<a href="mailto:{mail}">Email</a><ul class="socials1-items">{links}</ul></div></div>'
        '<div id="HospitalLocatorDetailsBelowMap">'
        '<div class="card"><div class="card-header">Veterinarians</div><ul>'
        + "".join(f"<li>{v}</li>" for v in vets)
        + '</ul></div><div class="card"><div class="card-header">Species Treated</div><ul>'
        + "".join(f"<li> {s} </li>" for s in species)
        + "</ul></div></div>"
    )


def _caps(spark):
    # made-up hospitals; the same hospital (entry 1, "Oak") is captured twice
    rows = [
        capture(1, 1, "r", "detail", page(["Dr. A", "Dr. B"], ["Cats", "Dogs"], ["X", "Blog"], "hi@Oak.Example?subject=x"), 0, listed_name="Oak"),
        capture(2, 1, "r", "detail", page(["Dr. A"], ["Cats"], ["X"], "hi@oak.example"), 1, listed_name=" Oak "),
        capture(3, 1, "r", "detail", page(["Dr. A"], ["Dogs"], ["X"], "other@elm.example"), 2, listed_name="Elm"),
        capture(4, 2, "r", "detail", page(["Dr. C"], ["Cats"], [], "no-at-sign"), 3, listed_name="Oak"),
    ]
    ledger = spark.createDataFrame([ledger_row(1, "a", " il"), ledger_row(2, "b", "QC", country="Canada")], LEDGER_DDL)
    return spark.createDataFrame(rows, CAPTURES_DDL), ledger


def test_species_by_state(spark):
    caps, ledger = _caps(spark)
    got = sorted(tuple(r) for r in reports.species_by_state(caps, ledger).collect())
    assert got == [("IL", "Cats", 1), ("IL", "Dogs", 2), ("QC", "Cats", 1)]


def test_vets_at_multiple_hospitals(spark):
    caps, _ = _caps(spark)
    assert [tuple(r) for r in reports.vets_at_multiple_hospitals(caps).collect()] == [("Dr. A", 2)]


def test_social_platform_counts(spark):
    caps, _ = _caps(spark)
    got = sorted(tuple(r) for r in reports.social_platform_counts(caps).collect())
    assert got == [("Blog", 1), ("X", 2)]


def test_email_domain_counts(spark):
    caps, _ = _caps(spark)
    got = sorted(tuple(r) for r in reports.email_domain_counts(caps).collect())
    assert got == [("elm.example", 1), ("oak.example", 1)]
