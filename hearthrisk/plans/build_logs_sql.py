"""DuckDB reference query for the latest lines of the training build log."""

LATEST_TRAINING_LOG_LINES = """
select log_id, (row_number() over (order by log_ts desc, log_id desc))::int as log_rank, log_ts, message
from (select distinct * from ci_logs where log_group = 'release-main-training') qualify log_rank <= 100
"""
