"""Generate a small shop dataset with frequent ties, boundary values, nulls and hot keys.

All rows are synthetic, and some of the JSON is intentionally malformed.
"""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import START_MS, timestamp_at, local_time_string
from tillflow import schemas
from tillflow.sources.shop_tables import TABLE_SCHEMAS

Tables = dict[str, list[dict]]

DAY_S = 86_400
BULK_ORDER_IDS = (1, 2)
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-08 24:00:00",
    "2024-3-8 1:02:03",
]
INVALID_TIMESTAMPS += [
    "2024-03-08 00:00:01\n",
    "2024-03-08T00:00:01",
    "0000-00-00 00:00:00",
]
WORDS = [
    "蓝色",
    "耳机",
    "蓝色耳机",
    "色耳",
    "无线",
    "无线耳",
    "机",
    "耳机",
    "USB",
    "红 色",
    "",
]
PHRASE_PARTS = [
    "蓝色",
    "耳机",
    "无线",
    "红",
    "5G",
    "Pro",
    "pro",
    " ",
    "，",
    "Ｘ",
    "😀",
    "'",
    "\\",
]


def generate_tables(seed: int = 7) -> Tables:
    generator = _ShopDataGenerator(seed)
    orders = [generator.order(order_id) for order_id in range(1, 160)]
    return {
        "page_log": [generator.page(seq) for seq in range(3, 12_000, 3)],
        "log_lines": [generator.log_line(seq) for seq in range(5, 3_000, 5)],
        "db_changes": generator.changes(),
        "route_rules": generator.rules(),
        "order_info": generator.with_copies(orders),
        "order_detail": generator.with_copies(
            generator.lines(orders, bulk_lines=1_500)
        ),
        "payment_info": generator.with_copies(generator.payments(orders)),
        "sku_actions": generator.with_copies(
            [generator.action(action_id) for action_id in range(300)]
        ),
        "dim_user_info": [generator.user(user_id) for user_id in range(1, 25)],
        "dim_sku_info": [generator.sku(sku_id) for sku_id in range(1, 11)],
        "dim_lookup": generator.lookup(),
        "search_words": [{"word": word} for word in WORDS],
    }


def write_tables(tables: Tables, output_dir: Path, part: int = 0) -> None:
    """Write each table's rows as a Parquet part file in that table's directory."""
    for name, rows in tables.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


class _ShopDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases):
        return (
            default if self.random.random() < 0.9 else self.pick(*edge_cases or [None])
        )

    def moment(self) -> int:
        """Return seconds from START, usually near one of three midnights, occasionally in 1964."""
        base_offset = self.mostly(
            self.pick(0, 0, 0, 7_200, -DAY_S, DAY_S), 0, -60 * 365 * DAY_S
        )
        return base_offset + self.random.randrange(-400, 400)

    def sku_id(self) -> int | None:
        return self.mostly(self.pick(1, 1, 1, *range(1, 14)))

    def money(self) -> Decimal | None:
        amount = Decimal(self.random.randrange(1, 9)) * Decimal("12.25")
        return self.mostly(
            amount, None, Decimal(0), -amount, Decimal("99999999999999.99")
        )

    def phrase(self) -> str:
        return "".join(self.random.choices(PHRASE_PARTS, k=self.random.randrange(7)))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 10)

    def item(self, item_type: str | None) -> str | None:
        if item_type == "keyword":
            return self.mostly(self.phrase())
        if item_type == "sku_ids":
            return self.pick("", ",", ",,", "1,2,1", ",1,,2,,", " 1, a,A", "1\n", None)
        return self.mostly(
            str(self.sku_id()), None, "", " 1", "01", "-1", "1\n", "٣", "9" * 19
        )

    def page(self, seq: int) -> dict:
        page_id = self.mostly(
            self.pick("home", "search", "basket", "checkout", "pay", "good_detail")
        )
        item_type = self.pick("keyword", "sku_ids", "sku_id", None)
        item_type = (
            self.mostly("sku_id", item_type) if page_id == "good_detail" else item_type
        )
        device_id = self.pick(0, self.random.randrange(1, 90))
        page = {
            "page_id": page_id,
            "last_page_id": self.pick(None, "home", "home", ""),
            "during_time": self.mostly(
                self.random.randrange(3_000), None, -2_500, 10**12
            ),
            "item": self.item(item_type),
            "item_type": item_type,
            "source_type": self.pick("query", "promotion", None),
        }
        user_id = device_id // 4
        common = {
            "ar": self.pick("10", "20", None),
            "ch": self.pick("web", "Web", "store", None),
            "is_new": self.mostly(self.pick("0", "1"), None, "true", " 1"),
            "uid": (
                self.pick(str(user_id), None, None, "")
                if seq % 47
                else str(user_id + 1)
            ),
            "vc": self.pick("v1", "v2"),
        }
        displays = [
            self.mostly(self.display()) for _ in range(self.random.randrange(4))
        ]
        ts = START_MS + self.moment() // 5 * 5_000 + self.mostly(0, 1, -1)
        return {
            "seq": seq,
            "mid": self.mostly(f"d{device_id}", f"D{device_id}", str(device_id), ""),
            "common": self.mostly(common),
            "page": self.mostly(page),
            "displays": self.mostly(displays),
            "actions": None,
            "ts": self.mostly(ts, None, None, ts - 30 * DAY_S * 1_000, -1, 0, 1),
            "received_at": timestamp_at(seq / 7),
        }

    def display(self) -> dict:
        return {
            "display_type": self.pick("query", "recommend", None),
            "item": self.item("sku_id"),
            "item_type": self.mostly("sku_id", "activity_id", None),
            "display_order": self.pick(1, 2, None),
            "pos_id": 1,
        }

    def log_line(self, seq: int) -> dict:
        page = self.page(seq)
        record = {name: page[name] for name in ("page", "displays")}
        record["common"] = self.mostly(
            {**(page["common"] or {}), "mid": page["mid"]}, None, {}, 5
        )
        record["ts"] = self.mostly(page["ts"], str(page["ts"]), "soon", -5, 10**13, 1.5)
        launch = {
            "entry": "icon",
            "loading_time": self.pick(12, "12", "-3", "slow", 1.5, True),
        }
        record["start"] = self.pick(
            None, None, None, None, None, launch, {}, "yes", [launch]
        )
        record["actions"] = self.mostly(None, [], [1, {"ts": "x"}], {"ts": 1}, "none")
        text = json.dumps(
            record, ensure_ascii=self.pick(True, False), indent=self.mostly(None, 1)
        )
        invalid_lines = [
            None,
            "",
            " \t\n",
            text[:-9],
            f"{text} x",
            text + text,
            f"[{text}]",
            "null",
            "{}",
        ]
        return {
            "seq": seq,
            "line": self.mostly(text, *invalid_lines),
            "received_at": timestamp_at(seq * 60 - DAY_S),
        }

    def timed(self, row_id: int, seconds: int, **fields) -> dict:
        received_at = timestamp_at(seconds + self.mostly(0, 0.001, 30, DAY_S))
        create_time = self.mostly(local_time_string(seconds), *INVALID_TIMESTAMPS)
        return {
            "id": row_id,
            "create_time": create_time,
            "received_at": received_at,
            **fields,
        }

    def order(self, order_id: int) -> dict:
        seconds = self.mostly(self.moment(), -2, 0, 2)
        amount_columns = [
            field.name for field in schemas.ORDER if field.dataType == schemas.MONEY
        ]
        order = self.timed(
            order_id,
            seconds,
            province_id=self.mostly(self.pick(1, 2, 3, 9)),
            user_id=self.mostly(self.pick(0, self.random.randrange(28))),
            order_status=self.pick("1001", "1002", None),
            **{name: self.money() for name in amount_columns},
        )
        if order_id in BULK_ORDER_IDS:
            order["create_time"] = local_time_string(seconds)
        return order | {"seconds": seconds}

    def lines(self, orders: list[dict], bulk_lines: int = 0) -> list[dict]:
        parent_orders = self.random.choices(orders, k=3 * len(orders))
        parent_orders += [orders[0]] * bulk_lines + [orders[1]] * (bulk_lines // 8)
        return [
            self.timed(
                line_id,
                order["seconds"] + self.pick(0, 0, 0, -6, -5, 5, 6),
                order_id=self.mostly(order["id"], None, 9_999),
                sku_id=(
                    self.random.randrange(120)
                    if order["id"] in BULK_ORDER_IDS
                    else self.sku_id()
                ),
                sku_num=self.mostly(2),
                sku_name=self.pick("own name", "", None),
                order_price=self.money(),
                split_total_amount=self.money(),
            )
            for line_id, order in enumerate(parent_orders)
        ]

    def payments(self, orders: list[dict]) -> list[dict]:
        return [
            self.timed(
                payment_id,
                order["seconds"] + self.pick(-1, 0, 60, 60, 900, 901),
                order_id=self.mostly(order["id"], None, 9_999),
                user_id=self.mostly(order["user_id"], None, 3),
                total_amount=self.mostly(order["total_amount"], self.money()),
                subject=self.mostly(self.phrase()),
                payment_type=self.pick("1101", "1102", None),
            )
            for payment_id, order in enumerate(
                self.random.choices(orders, k=len(orders))
            )
        ]

    def action(self, action_id: int) -> dict:
        return self.timed(
            action_id,
            self.moment(),
            kind=self.mostly(
                self.pick("cart", "favor", "refund", "comment"), "order", "Cart"
            ),
            user_id=self.mostly(self.random.randrange(28)),
            sku_id=self.sku_id(),
            order_id=self.mostly(self.random.randrange(4)),
            sku_num=self.mostly(3),
            refund_amount=self.money(),
            appraise=self.pick("1201", "1203", None),
        )

    def user(self, user_id: int) -> dict:
        dates = [
            "1990-05-17",
            "2014-03-14",
            "2014-03-15",
            "2024-03-11",
            "2024-03-12",
            "2031-06-01",
        ]
        birthday = self.pick(*dates, "2023-02-29", "17/05/1988", "", None)
        return {
            "id": user_id,
            "gender": self.pick("F", "M", "f", "", None),
            "birthday": birthday,
        }

    def sku(self, sku_id: int | None) -> dict:
        foreign_keys = {
            name: self.pick(1, 2, 3, 9, None)
            for name in ("spu_id", "tm_id", "category3_id")
        }
        name = self.pick('say "hi", ok', "a=b|c", "", None)
        return {"id": sku_id, "sku_name": name, "price": self.money(), **foreign_keys}

    def lookup(self) -> list[dict]:
        return [
            {
                "id": row_id,
                "dim": dim,
                "name": name,
                "area_code": str(row_id),
                "iso_code": None,
            }
            for dim in ("province", "trademark", "category3", "spu")
            for row_id, name in [
                (1, "蓝色耳机 Pro pro"),
                (2, "蓝色耳机 Pro pro"),
                (3, None),
            ]
        ]

    def image(self, row: dict) -> str | None:
        fields = {
            name: self.mostly(value, None, "", str(value))
            for name, value in row.items()
            if name not in ("received_at", "seconds") and self.random.random() < 0.95
        }
        text = json.dumps(fields, default=str, ensure_ascii=self.pick(True, False))
        return (
            text
            if self.random.random() < 0.96
            else self.pick(None, text[:-3], "[]", "{}")
        )

    def changes(self) -> list[dict]:
        orders = [self.order(order_id) for order_id in range(3, 70)]
        rows = [("order_info", "c", order) for order in orders]
        rows += [("order_detail", "c", line) for line in self.lines(orders)]
        rows += [("payment_info", "c", payment) for payment in self.payments(orders)]
        for _ in range(90):
            op, row_id, name = (
                self.pick(*"rcuuudt"),
                self.random.randrange(1, 30),
                self.phrase(),
            )
            status_update = {
                "order_status": self.pick("1002", "1003"),
                "operate_time": local_time_string(500),
            }
            price = self.pick("1.005", "1.01", "1.00", "cheap")
            rows += [
                ("order_info", op, self.pick(*orders[:9]) | status_update),
                ("user_info", op, self.user(row_id) | {"level": name, "Level": 1}),
                ("sku_info", op, self.sku(self.sku_id()) | {"price": price}),
                (
                    "base_trademark",
                    op,
                    {"id": row_id % 9, "tm_name": name, "logo_url": None},
                ),
                ("base_province", op, {"id": self.pick(2, 9), "name": name}),
            ]
        rows = self.with_copies(rows)
        self.random.shuffle(rows)
        return [
            {
                "seq": 100 + 2 * index,
                "topic": self.mostly(
                    f"a.shop.{table}", f"a.shop.{table}.x", "a.shop", f"a.b.{table}"
                ),
                "op": op,
                "before_json": (
                    self.image(row | {"order_status": "1001"}) if op in "ud" else None
                ),
                "after_json": None if op == "d" else self.image(row),
                "received_at": timestamp_at(index),
            }
            for index, (table, op, row) in enumerate(rows)
        ]

    def rules(self) -> list[dict]:
        fact_tables = ("order_info", "order_detail", "payment_info")
        rules = [
            (
                seq,
                "r",
                name,
                "insert",
                "kafka",
                f"dwd_{name}",
                ",".join(TABLE_SCHEMAS[name].names),
            )
            for seq, name in enumerate(fact_tables)
        ]
        rules += [
            (
                10,
                "r",
                "user_info",
                "insert",
                "hbase",
                "dim_user_info",
                "id,gender,,id, birthday",
            ),
            (11, "r", "user_info", "update", "hbase", "dim_user_info", "id,gender"),
            (12, "r", "user_info", "delete", "kafka", "dwd_user_gone", "id"),
            (
                13,
                "u",
                "base_province",
                "update",
                "hbase",
                "dim_base_province",
                "id,name",
            ),
            (
                14,
                "r",
                "base_trademark",
                "insert",
                "hbase",
                "../odd/name",
                "id,tm_name",
                "tm_name",
            ),
            (15, "r", "base_trademark", "update", "clickhouse", "brands", "id"),
            (
                16,
                "r",
                "order_info",
                "update",
                "kafka",
                "../odd topic",
                "id,order_status",
            ),
            (500, "c", "sku_info", "update", "hbase", "dim_sku_info", "id,price"),
            (
                601,
                "u",
                "user_info",
                "update",
                "hbase",
                "dim_user_info",
                "id,level,Level,a.b",
            ),
            (701, "d", "sku_info", "update", "hbase", "dim_sku_info", "id,price"),
            (901, "c", "sku_info", "update", "hbase", "dim_sku_info", "sku_name"),
            (951, "c", "sku_info", "insert", "kafka", "dwd_sku", None),
        ]
        return [
            dict(zip(schemas.RULE_CHANGE.names, rule, strict=False)) for rule in rules
        ]
