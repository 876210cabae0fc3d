"""Reference SQL (DuckDB dialect) stating what the ledger and discovery jobs return."""

from __future__ import annotations

# Registry state replayed from transition events: the entry starts at the last
# 'downloaded' event, else at the first 'uploaded'; later events update it.
LEDGER_STATE_CTE = """
ledger_live AS (
    SELECT * FROM (
        SELECT *, coalesce(max(CASE WHEN status = 'downloaded' THEN seq END) OVER w,
                           min(CASE WHEN status = 'uploaded' THEN seq END) OVER w) AS _start
        FROM ledger_events WINDOW w AS (PARTITION BY city_slug, snapshot_date)
    ) WHERE _start IS NOT NULL AND seq >= _start
),
ledger_state AS (
    SELECT city_slug, snapshot_date, arg_max(status, seq) AS status,
        arg_max("at", seq) FILTER (WHERE status = 'downloaded') AS downloaded_at,
        arg_max("at", seq) FILTER (WHERE status = 'uploaded') AS uploaded_at,
        arg_max("at", seq) FILTER (WHERE status = 'processed') AS processed_at,
        arg_max("at", seq) FILTER (WHERE status = 'complete') AS completed_at
    FROM ledger_live GROUP BY city_slug, snapshot_date
)"""

_LISTING_COUNTS = """
listing_counts AS (SELECT city_slug, snapshot_date, count(*) AS raw_rows FROM raw_listings GROUP BY ALL)"""

LEDGER_STATE_SQL = f"WITH {LEDGER_STATE_CTE.strip()}\nSELECT * FROM ledger_state"
LEDGER_SUMMARY_SQL = f"WITH {LEDGER_STATE_CTE.strip()}\nSELECT status, count(*) AS snapshots FROM ledger_state GROUP BY status"
# Raw listing row counts of scopes with no entry or still 'downloaded'.
SELECT_NEW_SNAPSHOTS_SQL = f"""WITH {LEDGER_STATE_CTE.strip()},{_LISTING_COUNTS}
SELECT c.* FROM listing_counts c LEFT JOIN ledger_state s USING (city_slug, snapshot_date)
WHERE s.status IS NULL OR s.status = 'downloaded'"""
# Raw listing row counts of scopes whose status is 'uploaded'.
SELECT_PENDING_SNAPSHOTS_SQL = f"""WITH {LEDGER_STATE_CTE.strip()},{_LISTING_COUNTS}
SELECT c.* FROM listing_counts c JOIN ledger_state s USING (city_slug, snapshot_date) WHERE s.status = 'uploaded'"""

_OFFERED_CTE = r"""
offered AS (
    SELECT DISTINCT c.city_slug, h.d AS snapshot_date
    FROM (
        SELECT regexp_extract(hit, '^(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/$', 1) AS p,
               regexp_extract(hit, '^(.*)/([0-9]{4}-[0-9]{2}-[0-9]{2})/$', 2) AS d
        FROM (SELECT unnest(regexp_extract_all(html, '[^\s"''<>]*/[0-9]{4}-[0-9]{2}-[0-9]{2}/', 0)) AS hit FROM index_pages)
    ) h JOIN city_catalog c ON ends_with(h.p, c.url_path)
)"""

# Distinct offered (city, date) pairs, ascending.
DISCOVER_SNAPSHOTS_SQL = f"WITH {_OFFERED_CTE.strip()}\nSELECT * FROM offered ORDER BY city_slug, snapshot_date"
# Offered pairs not yet uploaded, processed or complete.
SNAPSHOT_DISCOVERY_RUN_SQL = f"""WITH {LEDGER_STATE_CTE.strip()},{_OFFERED_CTE}
SELECT o.* FROM offered o LEFT JOIN ledger_state s USING (city_slug, snapshot_date)
WHERE s.status IS NULL OR s.status = 'downloaded'
ORDER BY city_slug, snapshot_date"""
