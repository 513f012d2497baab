"""Key and sort columns for attempts, pages, runs and series."""

# Request parameters, which are repeated on every response to that request.
REQUEST_COLUMNS = ("run_id", "tenant_id", "report", "subsidiary", "requested_at")

# A series is all the runs of one report for one tenant and subsidiary.
SERIES_KEY = ("tenant_id", "report", "scope")
SERIES_ORDER = ("requested_at", "run_id")

# A run is a single request for one report. Its ID determines the other key columns.
RUN_KEY = ("run_id", *SERIES_KEY, "requested_at")
PAGE_KEY = (*RUN_KEY, "page_no")

# Attempts for a page are deduplicated by keeping the last one in this order.
ATTEMPT_ORDER = ("fetched_at", "response_id")
