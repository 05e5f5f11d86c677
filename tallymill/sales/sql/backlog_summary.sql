-- Uses: backlog_summaries
SELECT * EXCLUDE (edition) FROM backlog_summaries WHERE edition = 'all'
