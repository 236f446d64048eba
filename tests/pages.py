"""Small hand-written pages and tables for tests. All names, places and addresses are made up."""

from __future__ import annotations

import datetime

CAPTURES_DDL = (
    "capture_id bigint, entry_id bigint, run_id string, kind string, listed_name string, "
    "fetched_at timestamp_ntz, html string, fetch_error string"
)
LEDGER_DDL = (
    "entry_id bigint, source_file string, country string, sheet_pos int, row_pos int, "
    "city string, state string, data string"
)

SEARCH_OFALLON = """
<div class="hospital-locator">You are here
  <div id="hospitalLocatorResultsList">
    <a class="recno-lookup"><strong>Oak Vet</strong></a>
    <a class="recno-lookup"><strong>Elm Clinic</strong></a>
  </div>
</div>
<script>var locations = [
  {"name": "Your Location", "lat": 38.59, "lng": -89.91},
  {"name": " Oak Vet ", "address": "1 Oak St", "phone": "555-0100",
   "lat": 38.6, "lng": -89.9, "distance": 0.9, "icon": "general"},
  {"name": "Elm Clinic", "address": null, "phone": "555-0101"},
  {"name": "Oak Vet", "address": "9 Far Rd", "phone": "555-0102"}
];</script>
"""

DETAIL_OAK = """
<div id="hospitalLocatorDetailsAboveMap">
  <div class="card-body"><div>Phone: 000</div></div>
  <div class="card-body">
    <a href="https://example.com/map">Directions</a>
    <a href=" https://oak.example.com ">https://oak.example.com</a>
    <div>Phone: 555-0199</div>
    <a href="mailto:hi@oak.example.com">Email us</a>
    <ul class="socials1-items">
      <li><a href="https://example.com/old">Blog</a></li>
      <li><a href="https://example.com/new">Blog</a></li>
    </ul>
  </div>
</div>
<div id="HospitalLocatorDetailsBelowMap">
  <div class="card"><div class="card-header">Veterinarians</div>
    <ul><li> Dr. Ash </li><li>Dr. Birch</li></ul></div>
  <div class="card"><div class="card-header">Species Treated</div>
    <ul><li>Cats</li><li>Dogs</li></ul></div>
  <div class="card"><div class="card-header">Hospital Hours</div>
    <table><tr><td>Mon</td><td>8-5</td></tr><tr><td>Sun</td><td>Closed</td></tr></table></div>
  <div class="card"><div class="card-header">Mission</div><p> Care &amp; comfort. </p></div>
  <div class="card"><div class="card-header">Awards</div><p>Ignored.</p></div>
</div>
"""


def at(minute: int) -> datetime.datetime:
    return datetime.datetime(2024, 3, 1, 9, 0) + datetime.timedelta(minutes=minute)


def search_page(marker: str, results_list: bool = True, array: str = '[{"name": "Your Location"}]') -> str:
    listing = '<div id="hospitalLocatorResultsList"></div>' if results_list else ""
    script = f"<script>var locations = {array};</script>" if array is not None else ""
    return f'<div class="hospital-locator"><p>{marker}</p>{listing}</div>{script}'


def detail_page(body: str = "<div>Phone: 1</div>", below: str = '<div class="card"><div class="card-header">Mission</div><p>x</p></div>') -> str:
    below_html = f'<div id="HospitalLocatorDetailsBelowMap">{below}</div>' if below is not None else ""
    return f'<div id="hospitalLocatorDetailsAboveMap"><div class="card-body">{body}</div></div>{below_html}'


def capture(cid, entry_id, run_id, kind, html, minute, listed_name=None, error=None):
    return (cid, entry_id, run_id, kind, listed_name, at(minute), html, error)


def ledger_row(entry_id, city, state, data=None, country="United States"):
    return (entry_id, "/in/cities_input.xlsx", country, 0, entry_id, city, state, data)
