"""Small synthetic input tables with frequent ties, boundary values, nulls and duplicates.

Values are sampled from small pools to produce as many kinds of collision as possible.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tradebars import schemas

LISTED_SYMBOLS = ["QEMEL", "É", "A B", "Z"]
RAW_SYMBOLS = [*LISTED_SYMBOLS, "qemel", "é", "QEMEL ", "NEW"]
START_TIMES = [
    "2025-12-26T09:00",
    "2025-12-29T14:56",
    "2025-12-31T09:00",
    "2025-12-31T23:58",
]
MINUTES = [
    datetime.fromisoformat(start) + timedelta(minutes=offset)
    for start in [*START_TIMES, "2026-01-02T13:59"]
    for offset in range(4)
]
PRICES = [
    Decimal(text) for text in ("0", "0.0001", "20", "63.70", "64.25", "9999999.9999")
]
WIRE_PRICES = ["0.00004", "0.00005", "63.7", "63.70005", "9999999.9999"]
SECONDS_SUFFIXES = [
    "",
    ":00",
    ":30",
    ":30.0005",
    ":59.9994",
    ":59.9995",
    ":59.999999999",
    ":60",
    ":00Z",
]
ERROR_MESSAGES = [
    None,
    "",
    " \nsecond line",
    " Timeout after 30 ms ",
    "timeout after 7 MS",
    "é" * 600,
]


class EdgeCaseTables:
    """Generates rows for each input table, deterministically for a given ``seed``."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.made = {}
        self.pick = lambda *values: self.draw.choice(values)
        dim_minutes = self.draw.sample(MINUTES, 16)
        self.time_ids = dict(zip(dim_minutes, self.draw.sample(range(-5, 40), 16)))
        self.jobs = {
            f"job-{i}": (self.pick(*RAW_SYMBOLS), self.pick(*MINUTES[6:]))
            for i in range(60)
        }

    def rows(self, spec: schemas.TableSpec) -> list[tuple]:
        if spec.name not in self.made:
            self.made[spec.name] = list(getattr(self, spec.name)())
        return self.made[spec.name]

    def trade_request(self):
        for i in range(250):
            body = dict(
                zip(["eventId", "symbol", "price", "volume", "eventTime"], self._wire())
            )
            if self.draw.random() < 0.3:
                body[self.pick(*body)] = self.pick(
                    None, "", " ", -1, 0, 7, "x" * 11, True
                )
            text = json.dumps(body)
            payload = self.pick(
                *[text] * 20, None, "", "[]", "null", text[:-1], text + "}"
            )
            yield i, self._soon_after(self.pick(*MINUTES)), payload

    def trade_message(self):
        for i in range(160):
            event_id, symbol, price, volume, event_time = self._wire()
            published_at = MINUTES[-1] + timedelta(seconds=i // 3)
            row = (
                i,
                i // 60,
                published_at,
                event_id,
                symbol,
                Decimal(price),
                volume,
                event_time,
            )
            yield from [row] * self.pick(1, 1, 1, 2)

    def trade_redelivery(self):
        messages = self.rows(schemas.TRADE_MESSAGE)
        for message_id, batch_no, *rest in self.draw.choices(messages, k=50):
            yield message_id, self.draw.randint(batch_no + 1, 3), *rest

    def feed_bar(self):
        keys = self.draw.sample(
            [(symbol, ts) for symbol in LISTED_SYMBOLS for ts in MINUTES], 30
        )
        for i, (symbol, ts) in enumerate(keys):
            yield i, symbol.lower(), ts + timedelta(days=30), *self._measures(5)

    def raw_trade(self):
        for i in range(30, 200):
            event_time = self.pick(*MINUTES[6:]) + timedelta(
                milliseconds=self.pick(0, 30_000, 59_999)
            )
            values = (
                self.pick(*RAW_SYMBOLS),
                self.pick(*PRICES, *[PRICES[3]] * 30),
                self.pick(1, 2**33),
            )
            yield f"e{i}", *values, event_time, self._soon_after(event_time)

    def stg_trade_1m(self):
        keys = self.draw.sample(
            [(symbol, ts) for symbol in LISTED_SYMBOLS for ts in MINUTES], 50
        )
        for i, key in enumerate(keys):
            yield i - 9, *key, *self._measures(4), MINUTES[0]

    def fact_market_1m(self):
        keys = [
            (symbol, time_id)
            for symbol in LISTED_SYMBOLS
            for time_id in self.time_ids.values()
        ]
        for i, key in enumerate(self.draw.sample(keys, 36)):
            yield i - 9, *key, *self._measures(5), MINUTES[0]

    def dim_symbol(self):
        for symbol in [*LISTED_SYMBOLS, "IDLE"]:
            yield symbol, 'A, "B"', self.pick("", "Steel"), self.pick(
                "", "HOSE"
            ), MINUTES[0]

    def dim_time(self):
        for ts, time_id in self.time_ids.items():
            yield time_id, ts, ts.minute, ts.hour, ts.day, ts.month, ts.year

    def job_execution(self):
        for i, (job_id, bucket) in enumerate(list(self.jobs.items())[20:]):
            state = self.pick("RUNNING", "SUCCESS", "FAILED"), self.pick(0, 3)
            previous_result = self.pick(None, 1, 2), self.pick(None, "earlier")
            timestamps = self.pick(*MINUTES[:2]), self.pick(None, MINUTES[2])
            yield i, job_id, "BUILD_STAGING_1M", *bucket, *state, *previous_result, *timestamps

    def job_attempt(self):
        for i in range(150):
            job_id = self.pick(*list(self.jobs)[:45])
            symbol, minute = self.jobs[job_id]
            job = (
                job_id,
                "BUILD_STAGING_1M",
                symbol,
                minute.isoformat()[: self.pick(16, 19)],
            )
            timestamps = [
                self.pick(None, *[self._soon_after(minute)] * 3) for _ in range(2)
            ]
            result = (
                self.pick(None, "SUCCESS", "FAILED"),
                self.pick(None, 1, 8),
                self.pick(*ERROR_MESSAGES),
            )
            row = i, *job, self.pick(None, 0, 2, 3, 5), minute, *timestamps, *result
            yield from [row] * self.pick(1, 1, 2)

    def request_log(self):
        for i in range(400):
            scenario = self.pick(1, 2, 2, 2, 2), self.pick(
                "ingest", "simple", "filtered"
            )
            status = self.pick(None, *[202 if scenario[1] == "ingest" else 200] * 40)
            latency = self.pick(
                None, -3, 0, 1, 2, self.pick(200, 201, 500, 501, 1000, 1001)
            )
            time_range = [
                self.pick(None, self._soon_after(self.pick(*MINUTES))) for _ in range(2)
            ]
            price_range = [self.pick(None, None, self.pick(*PRICES)) for _ in range(2)]
            pagination = self.pick(None, -1, 0, 1), self.pick(None, 0, 2, 20, 21)
            response = status, latency, self.pick(None, True, False)
            query_params = (
                self.pick(None, *RAW_SYMBOLS),
                *time_range,
                *price_range,
                *pagination,
            )
            yield i, *scenario, self.draw.randint(1, 9), MINUTES[
                0
            ], *response, *query_params

    def monitor_snapshot(self):
        offset_values = [None, "-", "1\n", *["0", "50", "51", "500", "501", "5000"] * 4]
        for i in range(200):
            taken_at = MINUTES[0] + timedelta(seconds=self.pick(0, 3, 7, 60, 200, 201))
            stage = self.pick("baseline", "LOW", "HIGH"), self.pick(0, 20)
            metrics = [self.pick(None, 0, 50, 51, 200, 201) for _ in range(8)]
            partition_offsets = [
                (partition, *[self.pick(*offset_values) for _ in range(3)])
                for partition in range(self.pick(0, 1, 2))
            ]
            offsets = self.pick(None, *[partition_offsets] * 5)
            yield i, self.draw.randint(1, 12), taken_at, *stage, *metrics, offsets

    def metric_line(self):
        values = ["", "?", "-1", "1.005", *["0", "50", "51", "200", "201"] * 2]
        for i in range(300):
            time_of_day = self.pick(*["10:00:00"] * 5, "time", "1:00:00")
            if self.pick(True, False):
                file_name = "queue_depth.csv"
                fields = [self.pick(*values) for _ in range(10)]
            else:
                stage = self.pick("LOW", "low", "baseline")
                found = self.pick("true", "false", "")
                file_name = "e2e_latency.csv"
                fields = [stage, "Z", self.pick(*values), found]
            line = self.pick(",", " ").join([time_of_day, *fields]) + self.pick(
                *[""] * 8, ",", "\n"
            )
            yield i, self.draw.randint(1, 13), file_name, i + 1, line

    def _wire(self) -> tuple:
        event_id = self.pick(
            *[f"e{self.draw.randrange(70)}"] * 12, "E31", "x" * 36, "x" * 37
        )
        event_time = self.pick(*MINUTES[4:]).isoformat(self.pick("T", "t"))[
            :16
        ] + self.pick(*SECONDS_SUFFIXES)
        return (
            event_id,
            self.pick(*RAW_SYMBOLS),
            self.pick(*WIRE_PRICES),
            self.pick(1, 2**33),
            event_time,
        )

    def _soon_after(self, ts: datetime) -> datetime:
        delay_ms = self.pick(-1, 0, 1, 30_000, 60_000, 120_001, 180_000, 86_400_000)
        return ts + timedelta(milliseconds=delay_ms)

    def _measures(self, num_prices: int) -> tuple:
        price = self.pick(*PRICES, *[PRICES[3]] * 4)
        return *[price] * num_prices, self.pick(1, 2**33), self.pick(1, 2)
