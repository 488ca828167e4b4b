"""Reference SQL (DuckDB dialect) for the final results of the event streams.

Tables are registered as views under their names.  These state what the stream
jobs must hold after the whole feed, whatever the batch boundaries were.
"""

# The event table: the first delivery of each event id, unless it came more than
# three days (in microseconds) after the event happened.
ACCEPTED_EVENTS = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS delivery
    FROM subscriber_events
)
SELECT event_id, customer_id, event_type, event_time, received_at, customer_status, contract,
       monthly_charge, amount, churn_category, churn_reason, channel, note
FROM ranked
WHERE delivery = 1 AND epoch_us(received_at) - epoch_us(event_time) <= 259200000000
"""

# Events and distinct customers per UTC hour and event type, over accepted events.
HOURLY_EVENT_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, event_type,
       count(DISTINCT event_id) AS event_count, count(DISTINCT customer_id) AS customer_count
FROM ({ACCEPTED_EVENTS}) accepted
GROUP BY 1, 2
"""
