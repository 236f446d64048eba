"""Jobs: each reads the workload's tables from one folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding ``ledger.parquet``,
``captures.parquet``, ``centers.parquet``, ``archive.parquet`` and ``input_files.parquet``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.operators import archive, attempts, blocked_periods, clusters, details, geo, history, ledger, reports, search, validate
from vetsift.plans import batch, directory, ledger_store, snapshot_store, upkeep, work_list, workbook_status
from vetsift.session import materialise
from vetsift.sources import inputs, versions, workbooks
from vetsift.sources.tables import read_table, table_path
from vetsift.streaming import captures as streams


def classify_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Label every captured search page by the site's status text: results, no_results, blocked,
    unknown, or failed when it did not load or has no locator element."""
    return search.classify_search_pages(read_table(spark, root, "captures"))


def classify_refresh_pages(spark: SparkSession, root: str) -> DataFrame:
    """Label each repeated-search page as refreshed or failed."""
    return search.classify_refresh_pages(read_table(spark, root, "captures"))


def embedded_locations_json(spark: SparkSession, root: str) -> DataFrame:
    """Pull the embedded locations array text out of every loaded search page."""
    return search.embedded_locations_json(read_table(spark, root, "captures"))


def raw_location_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw element of each parsable embedded array, origin included."""
    return search.raw_location_entries(read_table(spark, root, "captures"))


def search_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location rows with the seven fixed fields from every valid search page."""
    return search.search_locations(read_table(spark, root, "captures"))


def listing_names(spark: SparkSession, root: str) -> DataFrame:
    """Hospital names shown in each search page's results list, in page order."""
    return search.listing_names(read_table(spark, root, "captures"))


def resolve_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """For each listed name, the first result link whose bold text contains it."""
    return search.resolve_listing_links(read_table(spark, root, "captures"))


def listing_json_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Names shown in the results list but absent from the embedded data, and the reverse."""
    return search.listing_json_mismatch(read_table(spark, root, "captures"))


def contact_details(spark: SparkSession, root: str) -> DataFrame:
    """Website, phone and email from each detail page's contact card."""
    return details.contact_details(read_table(spark, root, "captures"))


def social_links(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's social links, one per distinct label: first position, last address."""
    return details.social_links(read_table(spark, root, "captures"))


def detail_cards(spark: SparkSession, root: str) -> DataFrame:
    """The titled cards of each detail page's lower section, in page order."""
    return details.detail_cards(read_table(spark, root, "captures"))


def card_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's veterinarian and species-treated lists."""
    return details.card_lists(read_table(spark, root, "captures"))


def hospital_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's opening hours as ordered day and hours pairs."""
    return details.hospital_hours(read_table(spark, root, "captures"))


def mission_text(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page's mission statement."""
    return details.mission_text(read_table(spark, root, "captures"))


def weekly_open_hours(spark: SparkSession, root: str) -> DataFrame:
    """Minutes open per week from each detail page's opening-hours table."""
    return details.weekly_open_hours(read_table(spark, root, "captures"))


def parse_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every detail page parsed into contact, social, staff, species, hours and mission fields,
    with an error marker."""
    return details.parse_detail_pages(read_table(spark, root, "captures"))


def _captures(spark, root):
    return read_table(spark, root, "captures")


def _ledger(spark, root):
    return read_table(spark, root, "ledger")


def city_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each city's search attempts in a crawl run reduced to the status the ledger records."""
    return attempts.city_outcomes(_captures(spark, root))


def resolve_detail_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Per hospital opened in a run: attempts up to the first good detail page, four at most."""
    return attempts.resolve_detail_attempts(_captures(spark, root))


def match_details(spark: SparkSession, root: str) -> DataFrame:
    """Each detail page with the location row it enriches; orphans have no position."""
    return attempts.match_details(_captures(spark, root))


def detail_coverage_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city and run: hospitals listed, opened, and with a good detail page."""
    return attempts.detail_coverage_per_city(_captures(spark, root))


def requeue_blocked_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities marked not found only because the site blocked every counted search."""
    return attempts.requeue_blocked_cities(_captures(spark, root), _ledger(spark, root))


def update_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with each pending city's status written back from its crawl runs, committed as
    a new complete version after a backup of the ledger as it was (in a fresh folder under the
    session's checkpoint folder), and read back from that version."""
    base = streams.state_root(spark, "ledger")
    version = ledger_store.commit_ledger(spark, base, _captures(spark, root), initial=_ledger(spark, root))
    return spark.read.parquet(versions.version_path(base, version))


def pending_cities(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows not yet finished."""
    return ledger.pending_cities(_ledger(spark, root))


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    """One 20-mile directory search per pending city, with the site's country choice."""
    return ledger.search_requests(_ledger(spark, root))


def ledger_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Work-list rows per country and recorded status."""
    return ledger.ledger_status_summary(_ledger(spark, root))


def repeated_work_list_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities listed more than once, ignoring case and surrounding white space."""
    return ledger.repeated_work_list_cities(_ledger(spark, root))


def city_title_case(spark: SparkSession, root: str) -> DataFrame:
    """Each work-list city in the export's title case."""
    return ledger.city_title_case(_ledger(spark, root))


def dedup_captures(spark: SparkSession, root: str) -> DataFrame:
    """One row per capture_id with the number of deliveries."""
    return reports.dedup_captures(_captures(spark, root))


def city_run_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per city and run: first and last load and pages of each kind."""
    return reports.city_run_timeline(_captures(spark, root))


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run, country and page kind: loads, failed loads and cities."""
    return reports.run_report(_captures(spark, root), _ledger(spark, root))


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed loads by page kind and error class."""
    return reports.fetch_error_summary(_captures(spark, root))


def late_capture_report(spark: SparkSession, root: str) -> DataFrame:
    """Captures loaded more than a day before a capture that arrived ahead of them."""
    return reports.late_capture_report(_captures(spark, root))


def location_key_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How often each location field is absent, null, a number or a string."""
    return reports.location_key_completeness(_captures(spark, root))


def practice_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Listed locations by practice type and state."""
    return reports.practice_mix_by_state(_captures(spark, root), _ledger(spark, root))


def duplicate_hospital_listings(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals listed for more than one work-list city."""
    return reports.duplicate_hospital_listings(_captures(spark, root))


def approx_distinct_hospitals_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hospitals per state, from mergeable sketches."""
    return reports.approx_distinct_hospitals_by_state(_captures(spark, root), _ledger(spark, root))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stated distance per state."""
    return reports.approx_distance_quantiles(_captures(spark, root), _ledger(spark, root))


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals per email domain on detail pages."""
    return reports.email_domain_counts(_captures(spark, root))


def social_platform_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals per social media label."""
    return reports.social_platform_counts(_captures(spark, root))


def species_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals treating each species, per state."""
    return reports.species_by_state(_captures(spark, root), _ledger(spark, root))


def vets_at_multiple_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Veterinarians listed at two or more hospitals."""
    return reports.vets_at_multiple_hospitals(_captures(spark, root))


def _places(spark, root):
    return reports.places(_captures(spark, root))


def radius_search(spark: SparkSession, root: str) -> DataFrame:
    """Every captured location within 20 miles of each city centre."""
    return geo.radius_search(read_table(spark, root, "centers"), _places(spark, root))


def nearest_hospitals_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest distinct hospitals of each city centre."""
    return geo.nearest_hospitals(read_table(spark, root, "centers"), _places(spark, root))


def distance_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stated distance of each location against the distance from its city's centre."""
    return geo.distance_consistency(read_table(spark, root, "centers"), _places(spark, root))


def hospitals_per_grid_cell(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hospitals per tenth-of-a-degree cell."""
    return geo.hospitals_per_grid_cell(_places(spark, root))


def cities_without_nearby_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Work-list cities with no captured location within 20 miles of their centre."""
    return geo.cities_without_nearby_hospital(
        _ledger(spark, root), read_table(spark, root, "centers"), _places(spark, root)
    )


def archive_entries(spark: SparkSession, root: str) -> DataFrame:
    """The archive read back as one row per archived location entry."""
    return archive.archive_entries(read_table(spark, root, "archive"))


def archive_corrupt_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows whose payload cannot be read."""
    return archive.archive_corrupt_report(read_table(spark, root, "archive"))


def archive_day_diff(spark: SparkSession, root: str) -> DataFrame:
    """Hospitals added or removed per city key between consecutive archived days."""
    return archive.archive_day_diff(read_table(spark, root, "archive"))


def daily_archive_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The archive with newly captured arrays merged in: per day and key the latest wins. The
    stored archive is written partitioned by day (in a fresh folder under the session's
    checkpoint folder), then only the days with new payloads are rewritten; the result is read
    back from that table."""
    old = read_table(spark, root, "archive")
    folder = streams.state_root(spark, "archive-table")
    archive.write_archive(archive.latest_rows(old).drop("seq").withColumn("is_new", F.lit(False)), folder, only_new_days=False)
    new = archive.new_payloads(_captures(spark, root), _ledger(spark, root))
    archive.write_archive(materialise(archive.upsert_archive(old, new)), folder)
    return spark.read.parquet(folder).select("day", "key", "country", "payload")


def latest_hospital_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One current row per hospital and city from its latest capture, by a merge into a stored table (in a fresh
    folder under the session's checkpoint folder)."""
    return snapshot_store.update_snapshot(spark, streams.state_root(spark, "sightings"), _captures(spark, root))


def hospital_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of each hospital's listed address and phone."""
    return history.hospital_change_history(_captures(spark, root))


def validate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Every search and detail page checked against the structure extraction needs. Accepted
    and quarantined pages are written to separate outputs (in a fresh folder under the session's
    checkpoint folder); a bad page never fails the job."""
    folder = streams.state_root(spark, "routed")
    return validate.route_captures(_captures(spark, root), f"{folder}/accepted", f"{folder}/quarantine")


def discover_input_files(spark: SparkSession, root: str) -> DataFrame:
    """Every intake workbook in the file listing; fails when there is none."""
    found = inputs.discover_input_files(read_table(spark, root, "input_files"))
    return inputs.require_any(found)


def first_input_file(spark: SparkSession, root: str) -> DataFrame:
    """The single workbook a one-file run uses: the first matching path."""
    listing = read_table(spark, root, "input_files")
    inputs.require_any(inputs.discover_input_files(listing))
    return inputs.first_input_file(listing)


def hospital_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Detail-page hospitals grouped into businesses through shared email addresses."""
    return clusters.hospital_entity_clusters(_captures(spark, root))


def build_directory(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job, from the intake workbooks' cities to export, outcomes, archive, ledger and quarantine (in a
    fresh folder under the session's checkpoint folder). Returns the export: 16 text columns per hospital of every added
    city run."""
    return batch.build_directory(spark, root, streams.state_root(spark, "directory-batch"))


def export_directory_files(spark: SparkSession, root: str) -> DataFrame:
    """Write one export workbook per added city run (into a fresh folder under the session's
    checkpoint folder) and list each file with its name and record count."""
    folder = streams.state_root(spark, "exports")
    written = directory.write_exports(_captures(spark, root), _ledger(spark, root), folder)
    return written.select("entry_id", "run_id", "file_name", "row_count")


def standardize_records(spark: SparkSession, root: str) -> DataFrame:
    """Hospital records with all fourteen fields and the site's defaults."""
    _, _, records = directory.build_records(_captures(spark, root))
    return records


def flatten_export_values(spark: SparkSession, root: str) -> DataFrame:
    """Records with list and mapping fields rendered as export text."""
    _, _, records = directory.build_records(_captures(spark, root))
    return directory.flatten(records)


def merge_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every location row with the fields of its detail pages merged in, later pages winning field by field."""
    captures = _captures(spark, root)
    runs = materialise(directory.export_runs(captures))
    locations = directory.export_locations(captures, runs)
    merged = directory.merge_detail_fields(directory.matched_details(captures, locations))
    return directory.enriched_locations(locations, merged)


def phone_override_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Locations whose detail-page phone differs from the search data's phone."""
    return directory.phone_override_conflicts(_captures(spark, root))


def _stream_source(root):
    return table_path(root, "captures")


def stream_daily_capture_counts(spark: SparkSession, root: str) -> DataFrame:
    """Page loads per day and kind, maintained from the capture stream."""
    return streams.daily_capture_counts(spark, _stream_source(root), streams.state_root(spark, "daily-counts"))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bad pages routed out of the capture stream with a reason."""
    return streams.quarantine(spark, _stream_source(root), streams.state_root(spark, "quarantine"))


def stream_city_status(spark: SparkSession, root: str) -> DataFrame:
    """Each city run's status maintained from the capture stream, the ledger rewritten per batch."""
    return streams.city_status(
        spark, _stream_source(root), _ledger(spark, root), streams.state_root(spark, "city-status")
    )


def stream_archive_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The daily archive kept current from the capture stream."""
    return streams.archive_upsert(
        spark, _stream_source(root), _ledger(spark, root), read_table(spark, root, "archive"),
        streams.state_root(spark, "archive"),
    )


def incremental_directory_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job run incrementally from the capture stream: export, outcomes, archive, ledger and
    quarantine are saved after each batch. Returns the export."""
    return streams.directory_stream(
        spark, _stream_source(root), _ledger(spark, root), read_table(spark, root, "archive"),
        streams.state_root(spark, "directory"),
    )


def stream_pending_cities(spark: SparkSession, root: str) -> DataFrame:
    """The same for unfinished cities only. Returns what was decided for each."""
    return streams.pending_cities_stream(
        spark, _stream_source(root), _ledger(spark, root), read_table(spark, root, "archive"),
        streams.state_root(spark, "pending"),
    )


def refresh_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Load the intake workbooks into the ledger (in a fresh folder under the session's checkpoint folder) and
    list the cities that were added."""
    folder = streams.state_root(spark, "work-list")
    files = inputs.discover_input_files(read_table(spark, root, "input_files"))
    cells = read_table(spark, root, "workbook_rows")
    return work_list.refresh_work_list(spark, cells, files, _ledger(spark, root), f"{folder}/ledger", f"{folder}/bad-sheets")


def orphan_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages whose listed name matches no location of their run's search page."""
    return attempts.orphan_details(attempts.match_details(_captures(spark, root)))


def unreadable_archive_days(spark: SparkSession, root: str) -> DataFrame:
    """(day, key) whose current archive payload cannot be read, so it yields no entries."""
    return archive.unreadable_archive_days(read_table(spark, root, "archive"))


def repeated_capture_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """How many capture deliveries repeated an earlier one."""
    return reports.repeated_deliveries(reports.dedup_captures(_captures(spark, root)))


def process_pending_cities(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch run for unfinished cities: export, archive, ledger and quarantine are written (in
    fresh folders under the session's checkpoint folder). Returns what was committed per city."""
    folder = streams.state_root(spark, "batch")
    return batch.run_batch(spark, root, f"{folder}/run", f"{folder}/ledger", f"{folder}/archive")["cities"]


def stale_added_cities(spark: SparkSession, root: str) -> DataFrame:
    """Cities due for a new crawl: their latest added run is over 90 days old."""
    return upkeep.stale_added_cities(_ledger(spark, root), _captures(spark, root))


def missing_detail_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Listed hospitals without a good detail page in any run."""
    return upkeep.missing_detail_backlog(_captures(spark, root))


def detail_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per detail field, how many hospital records got a value, a blank or nothing."""
    return upkeep.detail_field_completeness(_captures(spark, root))


def export_row_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed between the exports of each city's two latest added runs."""
    return upkeep.export_row_diff(_captures(spark, root), _ledger(spark, root))


def national_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every hospital once, over all cities and runs."""
    return upkeep.national_directory(_captures(spark, root))


def read_ledger_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of the current intake workbooks as ledger rows, tagged by country and position."""
    files = inputs.discover_input_files(read_table(spark, root, "input_files"))
    return workbooks.read_ledger_workbooks(read_table(spark, root, "workbook_rows"), files)


def update_intake_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Each city's recorded status written back into the intake workbooks, which are backed up first (both in a fresh folder under
    the session's checkpoint folder). Returns each row's Data cell before and after."""
    files = inputs.discover_input_files(read_table(spark, root, "input_files"))
    cells = read_table(spark, root, "workbook_rows")
    return workbook_status.update_intake_workbooks(cells, files, _ledger(spark, root), streams.state_root(spark, "intake"))


def blocked_search_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which the site refused every search."""
    return blocked_periods.blocked_search_periods(_captures(spark, root))


def match_hospital_records(spark: SparkSession, root: str) -> DataFrame:
    """Listings of one hospital that differ in spelling or lack fields, brought together."""
    return clusters.match_records(clusters.listed_records(_captures(spark, root)))


def directory_as_of(spark: SparkSession, root: str, as_of: date = date(2024, 2, 15)) -> DataFrame:
    """The directory as it stood on a past day."""
    return archive.directory_as_of(read_table(spark, root, "archive"), _captures(spark, root), _ledger(spark, root), as_of)
