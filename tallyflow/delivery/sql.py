"""DuckDB SQL equivalents of the delivery queries, each named after its function in `queries`."""


def _is_valid_coordinate(lat: str, lon: str) -> str:
    # Parquet statistics exclude NaN, and DuckDB skips range checks that they appear to satisfy.
    return f"(isfinite({lat} + {lon}) AND abs({lat}) <= 90 AND abs({lon}) <= 180)"


def _metres_from_ping(lat: str, lon: str) -> str:
    return f"""if({_is_valid_coordinate(lat, lon)}, round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(ping.lat - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians(ping.lat))
            * pow(sin(radians(ping.lon - {lon}) / 2), 2)))))::BIGINT, NULL)"""


_WITH_ORDERS = f"""
WITH events AS (SELECT DISTINCT * FROM delivery_events),
orders AS (
    SELECT * FROM events WHERE event_type = 'order.created' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1
),
pings AS MATERIALIZED (
    SELECT * FROM events
    WHERE event_type = 'courier.location' AND courier_id IS NOT NULL AND {_is_valid_coordinate("lat", "lon")}
),
payments AS (
    SELECT orders.order_id, orders.lat, orders.lon, orders.event_time AS created_at,
        min(later.event_time) FILTER (later.event_type = 'payment.completed') AS confirmed_at,
        count(*) FILTER (later.event_type = 'payment.failed') AS failed_payments
    FROM orders JOIN events later ON later.order_id = orders.order_id
        AND later.event_time BETWEEN orders.event_time AND orders.event_time + INTERVAL 15 MINUTES
    GROUP BY ALL
)"""


def _with_nearest_couriers(time_col: str) -> str:
    return f"""{_WITH_ORDERS},
distances AS (
    SELECT payments.order_id, ping.courier_id,
        {_metres_from_ping("payments.lat", "payments.lon")} AS distance_m
    FROM payments JOIN pings ping
        ON ping.event_time <= {time_col} AND ping.event_time > {time_col} - INTERVAL 5 MINUTES
    QUALIFY row_number() OVER (PARTITION BY payments.order_id, ping.courier_id
        ORDER BY ping.event_time DESC, ping.event_id DESC) = 1
),
ranked AS (
    SELECT order_id,
        (row_number() OVER (PARTITION BY order_id ORDER BY distance_m, courier_id))::INT AS place,
        courier_id, distance_m
    FROM distances WHERE distance_m <= 3000
)"""


CONFIRM_ORDERS = f"""{_WITH_ORDERS}
SELECT order_id, created_at,
    CASE WHEN confirmed_at IS NOT NULL THEN 'confirmed'
        WHEN created_at + INTERVAL 15 MINUTES > (SELECT max(received_at) FROM events) THEN 'waiting'
        ELSE 'expired' END AS status,
    confirmed_at, failed_payments
FROM payments"""

PAYMENT_RECONCILIATION = f"""{_WITH_ORDERS}
SELECT order_id, amount AS price, coalesce(charges, 0) AS payments,
    coalesce(charged, 0)::DECIMAL(24,2) AS paid,
    CASE WHEN event_id IS NULL THEN 'no_order' WHEN charges IS NULL THEN 'unpaid'
        WHEN charges > 1 THEN 'charged_again' WHEN charged = amount THEN 'matched'
        ELSE 'wrong_amount' END AS status
FROM orders FULL JOIN (
    SELECT order_id, count(*) AS charges, sum(amount) AS charged FROM events
    WHERE event_type = 'payment.completed' AND order_id IS NOT NULL GROUP BY ALL
) USING (order_id)"""

ORDER_LIFECYCLE = f"""{_WITH_ORDERS},
changes AS (
    SELECT * FROM events JOIN (
        VALUES ('order.created', 'created'), ('payment.completed', 'paid'),
            ('courier.assigned', 'assigned'), ('order.delivered', 'delivered'),
            ('order.cancelled', 'cancelled')) AS states(event_type, state) USING (event_type)
    WHERE order_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY event_time, event_id)
)
SELECT order_id, (row_number() OVER steps)::INT AS step_no, state, event_time AS entered_at,
    lead(event_time) OVER steps AS left_at,
    concat(lag(state) OVER steps, '>', state) IN ('>created', 'created>paid', 'paid>assigned',
        'assigned>delivered', 'created>cancelled', 'paid>cancelled', 'assigned>cancelled')
        AS expected
FROM changes WINDOW steps AS (PARTITION BY order_id ORDER BY event_time, event_id)"""

NEARBY_COURIERS = (
    f"{_with_nearest_couriers('created_at')} SELECT * FROM ranked WHERE place <= 5"
)

ORDER_TRACKING_FEED = f"""{_WITH_ORDERS},
assignments AS (
    SELECT order_id, courier_id, event_time AS since FROM events
    WHERE event_type = 'courier.assigned' AND courier_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1
),
endings AS (
    SELECT order_id, min(event_time) AS ended_at FROM events
    WHERE event_type IN ('order.delivered', 'order.cancelled') GROUP BY ALL
)
SELECT orders.order_id, ping.event_id, ping.courier_id, ping.event_time, ping.lat, ping.lon,
    {_metres_from_ping("orders.dest_lat", "orders.dest_lon")} AS remaining_m
FROM orders JOIN assignments USING (order_id) LEFT JOIN endings USING (order_id)
JOIN pings ping ON ping.courier_id = assignments.courier_id
WHERE ping.event_time >= since AND (ended_at IS NULL OR ping.event_time < ended_at)"""

LATEST_POSITIONS = f"""{_WITH_ORDERS}
SELECT courier_id, event_time, lat, lon FROM pings
WHERE event_time + INTERVAL 5 MINUTES > (SELECT max(received_at) FROM events)
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY event_time DESC, event_id DESC) = 1"""

STREAM_LATEST_POSITIONS = LATEST_POSITIONS

STREAM_ORDER_FULFILMENT = f"""{_with_nearest_couriers("confirmed_at")}
SELECT order_id, confirmed_at, courier_id, distance_m
FROM payments LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (order_id)
WHERE confirmed_at IS NOT NULL"""
