"""Reference SQL (DuckDB), kept beside the queries it states; collected here by query name."""

from vetsift.operators import archive, geo, reports, search
from vetsift.plans import work_list
from vetsift.sources import inputs
from vetsift.streaming import captures as streams

ORACLE_SQL: dict[str, str] = {
    "refresh_work_list": work_list.REFRESH_WORK_LIST_SQL,
    "discover_input_files": inputs.DISCOVER_INPUT_FILES_SQL,
    "first_input_file": inputs.FIRST_INPUT_FILE_SQL,
    "city_run_timeline": reports.CITY_RUN_TIMELINE_SQL,
    "run_report": reports.RUN_REPORT_SQL,
    "fetch_error_summary": reports.FETCH_ERROR_SUMMARY_SQL,
    "late_capture_report": reports.LATE_CAPTURE_REPORT_SQL,
    "dedup_captures": reports.DEDUP_CAPTURES_SQL,
    "location_key_completeness": reports.LOCATION_KEY_COMPLETENESS_SQL,
    "practice_mix_by_state": reports.PRACTICE_MIX_BY_STATE_SQL,
    "duplicate_hospital_listings": reports.DUPLICATE_HOSPITAL_LISTINGS_SQL,
    "hospitals_per_grid_cell": geo.HOSPITALS_PER_GRID_CELL_SQL,
    "radius_search": geo.RADIUS_SEARCH_SQL,
    "distance_consistency": geo.DISTANCE_CONSISTENCY_SQL,
    "cities_without_nearby_hospital": geo.CITIES_WITHOUT_NEARBY_HOSPITAL_SQL,
    "nearest_hospitals_top5": geo.NEAREST_HOSPITALS_TOP5_SQL,
    "archive_corrupt_report": archive.ARCHIVE_CORRUPT_REPORT_SQL,
    "archive_entries": archive.ARCHIVE_ENTRIES_SQL,
    "archive_day_diff": archive.ARCHIVE_DAY_DIFF_SQL,
    "unreadable_archive_days": archive.UNREADABLE_ARCHIVE_DAYS_SQL,
    "repeated_capture_deliveries": reports.REPEATED_CAPTURE_DELIVERIES_SQL,
    "stream_daily_capture_counts": streams.DAILY_CAPTURE_COUNTS_SQL,
    "embedded_locations_json": search.EMBEDDED_LOCATIONS_JSON_SQL,
    "raw_location_entries": search.RAW_LOCATION_ENTRIES_SQL,
}
