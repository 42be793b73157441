"""Small edge-case tables with ties, nulls, duplicates, skewed keys and boundary values.

All data is synthetic, including the keys, emails and malformed documents.
"""

import json
import random
from decimal import Decimal

from pyspark.sql import SparkSession

from tests.support import at, write_tables

CITIES = ["Hub"] * 5 + [
    "São Lume",
    "Sao Lume",
    "SAO LUME ",
    "",
    "null",
    "a|b",
    "😀",
    "～",
]
SALESMEN = ["Ada"] * 3 + ["Bo", "ada", "", "null", 'Q "x"', "Ébo"]
SOURCES = ["DB", "DB", "WS", "", " \t"]
AMOUNTS = ["10", "10", "-10", "0", "25.5", "-40", "0.004", "0.005", "9999999999.995"]
COOKIES = ["userId=a+%C3%A9 ; backend=%6Eew", "userId=1;userId=", "userId=%C3"]
URLS = ["/api/", "/api", "/?userId=a+b%21", "/?userId&userId=1", "/#?userId=1"]


def write_edge_case_tables(spark: SparkSession, data_dir: str, seed: int = 0) -> None:
    write_tables(spark, data_dir, _EdgeCaseRowGenerator(seed).by_table())


class _EdgeCaseRowGenerator(random.Random):
    def by_table(self) -> dict[str, list[dict]]:
        return {
            "sales_source": [self.sale(n) for n in range(1_500)],
            "inbox_files": [self.file(n) for n in range(60)],
            "feed_polls": [self.poll(n) for n in range(60)],
            "sales_log": [self.logged_sale(n) for n in range(600)],
            "lineage_events": self.with_copies([self.run_event() for _ in range(150)]),
            "metric_samples": self.with_copies(
                [self.metric_sample() for _ in range(1_500)]
            ),
            "edge_requests": self.with_copies([self.request(n) for n in range(1_200)]),
            "store_ops": self.with_copies([self.store_op(n) for n in range(1_200)]),
            "signups": self.with_copies([self.signup(n) for n in range(200)]),
            "elections": [self.election(n) for n in range(6)],
            "vote_attempts": self.with_copies([self.vote(n) for n in range(1_500)]),
            "delivery_events": self.with_copies(
                [self.delivery_event(n) for n in range(1_500)]
            ),
        }

    def one_of(self, *values):
        return self.choice(values)

    def time(self, num_steps: int, step_seconds: float):
        """Return a timestamp on a coarse grid, or a microsecond off it, to hit exact boundaries."""
        return at(
            self.randrange(num_steps) * step_seconds
            + self.one_of(0, 0, 0, 0, 1e-6, -1e-6)
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def sale(self, n: int) -> dict:
        return {
            "sale_id": f"s{n}",
            "city": self.choice([*CITIES, f"Town {n % 90}"]),
            "salesman": self.choice(SALESMEN),
            "amount": Decimal(self.choice(AMOUNTS[:6])),
            "event_time": self.time(60, 43_200),
            "source": self.choice(SOURCES),
            "published": self.random() < 0.3,
        }

    def sale_json(self) -> str:
        record = {
            "saleId": self.one_of(
                f"s{self.randrange(60)}", f"x{self.randrange(99)}", "", 7, None
            ),
            "city": self.choice([*CITIES, None, "c" * 121]),
            "salesman": self.choice([*SALESMEN, False, ["Bo"]]),
            "amount": self.choice(
                [*map(float, AMOUNTS), "10", "n/a", True, None, 1e12]
            ),
            "eventTime": self.one_of(*[self.time(9, 1).isoformat()] * 4, "soon", None),
            "source": self.choice([*SOURCES, None, "s" * 33]),
        }
        sampled_fields = {
            name: value for name, value in record.items() if self.random() < 0.97
        }
        return json.dumps(
            sampled_fields, separators=(",", ":"), ensure_ascii=self.random() < 0.2
        )

    def sale_array(self) -> str:
        text = (
            f"[{','.join(self.one_of(*[self.sale_json()] * 9, '3') for _ in range(9))}]"
        )
        return self.one_of(*[text] * 7, text[:-5], "[]", "", "{}")

    def file(self, n: int) -> dict:
        stem = self.one_of(
            "hot", "_resend", ".dot", "old/a", "é 1:%*", "n" * 300, *[f"f{n}"] * 6
        )
        suffix = self.one_of(".csv", ".csv", ".json", ".json", ".CSV")
        lines = [
            f"{self.one_of('', f's{line_no}')}, {self.choice(CITIES)},{self.choice(SALESMEN)},"
            f"{self.choice([*AMOUNTS, 'x'])},{self.one_of(at(n).isoformat(), 'x', '')},"
            for line_no in range(self.randrange(12))
        ]
        content = self.sale_array() if suffix == ".json" else "\r\n".join(lines)
        return {
            "file_id": 3 * n,
            "file_name": stem + suffix,
            "modified_at": self.time(9, 1),
            "content": content,
        }

    def poll(self, n: int) -> dict:
        return {
            "poll_id": 7 * n - 30,
            "polled_at": self.time(9, 1),
            "url": "https://feed.example",
            "status": self.one_of(200, 200, 200, 299, 300, None),
            "body": self.one_of(*[self.sale_array()] * 9, None),
        }

    def logged_sale(self, n: int) -> dict:
        duplicate_event = '{"saleId":"s1","city":"Hub","salesman":"Bo","amount":0.004}'
        value = self.one_of(
            *[self.sale_json()] * 9,
            duplicate_event,
            duplicate_event,
            None,
            "{",
            '{"City":1}',
        )
        return {
            "log_offset": n**2,
            "appended_at": self.time(4, 43_200),
            "event_value": value,
        }

    def run_event(self) -> dict:
        job_index = self.one_of(0, *[self.randrange(30)] * 2)

        def sample_datasets(dataset_index: int) -> list:
            dataset = {
                "namespace": self.one_of("db", "db", "fs"),
                "name": f"d{dataset_index % 25}",
            }
            return self.choices(
                [dataset, dataset, dataset, None, {"name": "d1"}], k=self.randrange(3)
            )

        return {
            "run_id": f"r{self.randrange(4)}",
            "event_type": self.one_of("START", "START", "COMPLETE", "FAIL", "fail"),
            "event_time": self.time(3, 1),
            "job_namespace": self.one_of("site", "site", ""),
            "job_name": f"job{job_index}",
            "producer": "test",
            "inputs": sample_datasets(job_index),
            "outputs": sample_datasets(job_index + self.randrange(3)),
        }

    def metric_sample(self) -> dict:
        labels = self.one_of(
            *[{"job": "api-service", "instance": "a", "uri": "/api/x", "area": "heap"}]
            * 3,
            {"job": "api-service", "instance": "b", "uri": "/api/x", "status": None},
            {
                "job": "processing-service",
                "instance": None,
                "method": "GET",
                "area": "heap",
            },
            {"job": "api-service-2", "area": "nonheap"},
            {"area": "heap"},
        )
        metric_names = "up process_cpu_usage jvm_memory_used_bytes http_server_requests_seconds_count"
        return {
            "sampled_at": self.time(self.one_of(20, 200), 15),
            "metric": self.choice(metric_names.split()),
            "series_labels": self.sample(list(labels.items()), len(labels)),
            "sample_value": float(
                self.one_of(0, 0, 0, 1, 0.7, 0.7, 50, "nan", "inf", "-inf")
            ),
        }

    def request(self, n: int) -> dict:
        headers = {
            "x-user-id": self.one_of("", None, f"u{n % 50}", "a😀"),
            "cookie": self.choice(COOKIES),
            "x-backend-target": self.one_of("", "new", "legacy", "NEW"),
            "x-api-key": self.one_of(
                "sample-key", "Sample-key", "", f"made-up-{n % 3}"
            ),
        }
        return {
            "request_id": n,
            "requested_at": self.time(self.one_of(3, 240, 500), 0.25),
            "host": self.one_of(
                *[f"{subdomain}.shop.example" for subdomain in ("web", "api", "WEB")],
                None,
            ),
            "target": self.one_of("legacy", "legacy", "legacy", "new", "", None),
            "method": self.one_of("GET", "HEAD", "get"),
            "url": self.choice(URLS),
            "headers": self.one_of(*[self.sample(list(headers.items()), 2)] * 5, None),
            "remote_addr": self.one_of(
                *["192.0.2.1"] * 3, f"192.0.2.{n % 40}", "", None
            ),
            "status": self.one_of(200, 200, 201, 429, None),
            "latency_ms": self.one_of(n, 2**31 - 1, -(2**31), None),
            "cache_control": self.one_of(
                "max-age=0", "s-maxage=9, max-age=1", "No-Store", None
            ),
            "body_hash": self.one_of("a", "a", "b", None),
            "shadow_of": self.one_of(None, None, 5, n, self.randrange(1_500)),
            "reviewed_bot": self.one_of(False, None, None, n % 7 == 0),
        }

    def store_op(self, n: int) -> dict:
        op = self.choice(
            "hit hit hit miss write write delete put create take retry ack".split()
        )
        product_id = self.one_of("p1", "p1", "", f"p{self.randrange(9)}")
        cache_keys = dict.fromkeys(
            ["hit", "miss", "write", "delete"], f"products:{product_id}"
        )
        key = {**cache_keys, "put": product_id}.get(
            op, self.one_of("m0", *[f"m{n // 40}"] * 3)
        )
        patch = {
            self.one_of("name", "price", "stock", "id", "updatedAt", "", 'é"'): value
            for value in self.sample(
                ["Lamp", "7", 1.5, 3, None, True, {"w": [1, "a:"]}, []], 2
            )
        }
        return {
            "seq": 2 * n - 99,
            "logged_at": at(n // 25 * 10 - self.one_of(0, 0, 0, 60)),
            "store": self.one_of("a", "a", "a", "b", ""),
            "op": self.one_of(*[op] * 60, "clear", "HIT"),
            "item_key": self.one_of(*[key] * 15, None),
            "removed": self.one_of(0, 1, 2**31 - 1, -1, None),
            "body": self.one_of(*[json.dumps(patch)] * 6, "", None, "[]", "{"),
        }

    def signup(self, n: int) -> dict:
        person_id = self.randrange(150)
        return {
            "user_id": f"u{n}",
            "auth_provider": self.one_of("mail", "Mail"),
            "auth_provider_id": self.one_of("0", *[str(self.randrange(300))] * 4),
            "email": self.one_of(
                f"p{person_id}@x.example", f" P{person_id}@X.example ", " ", None
            ),
            "phone": self.one_of(str(self.randrange(99)), "", None),
            "created_at": self.time(9, 1),
            "identity_hash": self.one_of(*[str(person_id)] * 5, "", None),
            "voter_id": f"v{n % 60}",
        }

    def election(self, n: int) -> dict:
        return {
            "election_id": ["", "é/1=%", "e2", "e3", "e4", "unused"][n],
            "name": "Council",
            "status": "draft",
            "starts_at": at(5) if n % 2 else None,
            "ends_at": at(40) if n % 3 else None,
        }

    def vote(self, n: int) -> dict:
        submitted_at = self.time(50, 1)
        payload = json.dumps({"choice": self.one_of("yes", "no", "", 1)})
        return {
            "vote_id": f"b{n}",
            "election_id": self.one_of(
                "", "é/1=%", "e2", "e2", "e2", "e3", "e4", "E4", None
            ),
            "voter_id": self.one_of("v1", *[f"v{self.randrange(70)}"] * 5, None),
            "vote_payload": self.one_of(
                *[payload] * 7, '{"sealed":"00"}', '{"choice":', None
            ),
            "submitted_at": submitted_at,
            "receipt_hash": self.one_of(f"r{self.randrange(900)}", f"r{n}", "", None),
            "token_expires_at": self.one_of(*[at(99)] * 8, submitted_at, None),
        }

    def delivery_event(self, n: int) -> dict:
        event_types = ["courier.location"] * 6 + [
            "order.created",
            "payment.completed",
        ] * 2
        event_types += [
            "payment.failed",
            "courier.assigned",
            "order.delivered",
            "order.cancelled",
        ]
        lat, lon = self.one_of(
            *[(self.randrange(5) / 128, self.one_of(180, -180, 179.99, -179.98))] * 6,
            *[(self.one_of(90, 89.99), self.randrange(-180, 180))] * 2,
            self.one_of((float("nan"), 0), (None, 0), (0, 180.5)),
        )
        return {
            "event_id": n,
            "event_type": self.choice(event_types),
            "event_time": self.time(30, 60),
            "received_at": self.time(30, 60),
            "order_id": self.one_of(-5, None, *[self.randrange(120)] * 6),
            "courier_id": self.one_of(1, None, *[self.randrange(30)] * 4),
            "lat": lat,
            "lon": lon,
            "dest_lat": self.one_of(0.01, 0.02, None),
            "dest_lon": 179.99,
            "amount": self.one_of(Decimal(9), Decimal(9), Decimal(0), None),
        }
