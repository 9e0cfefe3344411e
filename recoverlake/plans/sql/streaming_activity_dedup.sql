SELECT DISTINCT ON (activity_id) activity_id, account_id, agent_id, activity_date, channel, outcome, logged_ts, notes
FROM collection_activities
