"""A small synthetic dataset with a high proportion of edge cases.

Values are sampled from short lists, so nulls, duplicates, ties, hot keys and boundary timestamps all occur often.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from reviewtide import schemas
from reviewtide.schemas import BANDS, CLASSES, WEIGHT_COLUMNS
from tests.support import review, utc, write_rows

_SCHEMAS = {
    "review_messages": schemas.MESSAGES,
    "rejected_messages": schemas.REJECTED_MESSAGES,
    "consumer_commits": schemas.COMMITS,
    "raw_reviews": schemas.RAW_REVIEWS,
    "reviews_for_ml": schemas.FEATURES,
    "review_predictions": schemas.PREDICTIONS,
    "processed_reviews": schemas.SCORED,
    "model_weights": schemas.MODEL_WEIGHTS,
}

_WORDS = [
    "good",
    "BAD",
    "Bad",
    "room",
    "café",
    "CAFÉ",
    "cafe\u0301",
    "İzmir",
    "дом",
    "川",
    "it's",
    "a1b",
    "😀",
    "so-so",
]
_SEPARATORS = [" ", " ", ", ", "\n", "\u00a0", '"', "\\"]
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-07",
    "2024-01-08",
    "2024-01-14",
    "2024-01-15",
    "2024-01-22",
    "2024-03-04",
]
_MICROS = [0, 0, 0, 1, -1, 500_000]
_MINUTES = [0, 0, 10, 15, 30, 60, 90, 120, 720, 1439]

# Deliberately corrupted messages.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"5",
    b'"text"',
    b"[{}]",
    b"{}",
    b'{"review_id": "cut',
    b'{"review_id": "\xff"}',
    b'{"review_id": "a"} x',
    b'{"review_id": "a"}{"review_id": "b"}',
    b'{"review_id": "a"}, {}]',
    b"\xc3",
]
_FIELD_EDGE_CASES = {
    "review_id": [..., None, 7, ""],
    "username": [..., None, 40417, True, {"first": "a"}],
    "location": [..., None],
    "sentiment_bias": [..., None],
    "review_text": [..., None, ["a", 1]],
    "rating": [
        ...,
        None,
        "5",
        "-2",
        "five",
        "",
        4.5,
        5.0,
        2**31,
        2**63 - 1,
        2**63,
        True,
        {"stars": 5},
        [5],
    ],
    "timestamp": [
        ...,
        None,
        "soon",
        "2024",
        "2024-01-25",
        "2024-01-25 10:00:00",
        "2024-02-30T00:00:00",
        1706176800,
        "2024-01-25T24:00:00",
        "2024-01-25T10:00:00Z",
        "2024-01-25T10:00:00.5-03:30",
        "2024-01-25T10:00:00\n",
    ],
    "Rating": [1],
    "device": [{"rating": "3", "review_id": None}],
    "a.b/c": [1.5],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, nullable: bool = True):
        if nullable and self.random.random() < 0.05:
            return None
        return utc(self.pick(_DAYS)) + timedelta(
            minutes=self.pick(_MINUTES), microseconds=self.pick(_MICROS)
        )

    def text(self):
        if self.random.random() < 0.1:
            return self.pick([None, "", " ", "123 !"])
        return "".join(
            self.pick(_WORDS) + self.pick(_SEPARATORS)
            for _ in range(self.random.randint(1, 6))
        )

    def review_id(self) -> str:
        return self.pick(
            ["hot", "", f"id-{self.random.randrange(40)}"]
            + [f"id-{self.random.randrange(900)}"] * 9
        )

    def review(self) -> dict:
        return {
            "review_id": self.review_id(),
            "username": self.pick(
                [
                    "guest",
                    "guest",
                    "Guest",
                    "",
                    None,
                    f"user{self.random.randrange(30)}",
                ]
            ),
            "product": self.pick(
                [
                    "Hot Inn",
                    "Hot Inn",
                    "hot inn",
                    "Hot Inn ",
                    "",
                    None,
                    "É",
                    f"P{self.random.randrange(9)}",
                ]
            ),
            "category": self.pick(["Hotels", "Hotels", "hotels", "Tours", None]),
            "location": self.pick(["Bay", "Bay", "bay", "Unknown", "Åby", None]),
            "rating": self.pick([1, 1, 1, 2, 2, 3, 4, 5, 0, 9, -1, None, 2**31 - 1]),
            "review_text": self.text(),
            "sentiment_bias": self.pick(
                [*CLASSES, *CLASSES, "Positive", "neutral ", "unknown", None]
            ),
            "timestamp": self.time(),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def feature(self, fields: dict) -> dict:
        length = self.pick(
            [len(fields["review_text"] or "")] * 5 + [None, -1, 49, 50, 450, 500, 10**6]
        )
        return fields | {"review_length": length, "processed_at": self.time()}

    def archived(self, fields: dict) -> dict:
        stored_at = self.time() or None
        renamed = {
            "original_sentiment_bias": fields["sentiment_bias"],
            "created_at": fields["timestamp"],
        }
        return (
            fields
            | renamed
            | {
                "ingested_at": stored_at
                and stored_at + timedelta(minutes=self.pick([0, 3]))
            }
        )

    def scored(self, fields: dict) -> dict:
        return fields | {
            "predicted_sentiment_bias": self.pick([*CLASSES, *CLASSES, "mixed", None]),
            "sentiment_category": self.pick([*BANDS, "negative", "Negative", None]),
            "sentiment_score": self.pick(
                [self.random.randint(-8, 8) / 8] * 12
                + [None, math.nan, math.inf, -math.inf]
            ),
            "sentiment_match": self.pick([True, False, None]),
        }

    def prediction(self) -> dict:
        prob_values = [
            0.0,
            0.1,
            0.3,
            0.5,
            0.7,
            0.71,
            1.0,
            1.5,
            -0.1,
            None,
            math.nan,
            math.inf,
            round(self.random.random(), 4),
        ]
        labels = self.pick(
            [CLASSES] * 6
            + [CLASSES[:1], (), CLASSES[::-1], ("negative", "other", None, "negative")]
        )
        probs = [{"label": label, "prob": self.pick(prob_values)} for label in labels]
        return {
            "review_id": self.review_id(),
            "predicted_sentiment_bias": self.pick([*CLASSES, None]),
            "probs": self.pick([probs] * 9 + [None, [None, *probs]]),
            "predicted_at": self.time(),
        }

    def message_value(self) -> bytes | None:
        if self.random.random() < 0.12:
            return self.pick(_MALFORMED_PAYLOADS)
        fields = self.review()
        fields["timestamp"] = (
            fields["timestamp"] and fields["timestamp"].replace(tzinfo=None).isoformat()
        )
        for key in self.random.sample(
            sorted(_FIELD_EDGE_CASES), self.pick([0, 0, 1, 1, 2])
        ):
            fields[key] = self.pick(_FIELD_EDGE_CASES[key])
        return json.dumps(
            review(**fields),
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, 1]),
        ).encode()

    def messages(self) -> list[dict]:
        payloads = [self.message_value() for _ in range(500)]
        rows = []
        for partition_id, offset, count in (
            (0, 2**32 - 40, 450),
            (1, 5, 140),
            (7, 0, 1),
        ):
            received_at = utc("2024-01-27T23:00")
            for _ in range(count):
                offset += self.pick([1] * 12 + [2, 3, 70_000])
                received_at += timedelta(
                    seconds=self.pick([0, 1, 2, 2, 3, 5, 20, 20, 60, 61, -30])
                )
                rows.append(
                    {
                        "partition_id": partition_id,
                        "msg_offset": offset,
                        "received_at": received_at,
                        "value": self.pick(payloads),
                    }
                )
        self.random.shuffle(rows)
        return rows

    def commits(self, messages: list[dict]) -> list[dict]:
        rows = []
        for message in self.random.sample(
            [row for row in messages if row["partition_id"] != 7], 30
        ):
            group_id = self.pick(["raw_archive", "feature_stream", "Raw_archive"])
            position = {
                "partition_id": message["partition_id"],
                "next_offset": message["msg_offset"],
            }
            rows.append(
                {"group_id": group_id, "committed_at": utc(self.pick(_DAYS[:3]))}
                | position
            )
        return rows + [
            {
                "group_id": "idle",
                "partition_id": 99,
                "next_offset": 3,
                "committed_at": utc(_DAYS[0]),
            }
        ]

    def weights(self) -> list[dict]:
        features = [
            "_intercept",
            "_rating",
            "_length",
            "good",
            "bad",
            "room",
            "café",
            "дом",
            "izmir",
            "unused",
            "BAD",
        ]
        scale = {"_length": 1 / 1024}
        return [
            {"model_version": version, "feature": feature}
            | {
                name: self.random.randint(-4, 4) / 4 * scale.get(feature, 1)
                for name in WEIGHT_COLUMNS
            }
            for version, model_features in (
                (-1, features[3:6]),
                (2, features[1:8]),
                (10, features),
            )
            for feature in model_features
        ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    reviews = [generator.review() for _ in range(900)]
    features = generator.with_repeats(
        [generator.feature(fields) for fields in reviews[:750]]
    )
    messages = generator.messages()
    return {
        "review_messages": messages,
        "consumer_commits": generator.with_repeats(generator.commits(messages)),
        "raw_reviews": [
            generator.archived(fields)
            for fields in generator.with_repeats(reviews[100:])
        ],
        "reviews_for_ml": features,
        "review_predictions": generator.with_repeats(
            [generator.prediction() for _ in range(700)]
        ),
        "processed_reviews": generator.with_repeats(
            [generator.scored(fields) for fields in features[:700]]
        ),
        "model_weights": generator.weights(),
        "rejected_messages": generator.with_repeats(
            [
                message | {"target": target}
                for message in messages[:300]
                for target in ("raw", "features", "Raw")
            ]
        ),
    }


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in _SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    return _write(output_dir, generate_edge_case_tables(seed))


def write_empty_dataset(output_dir: Path) -> str:
    """Write a dataset in which every table except ``model_weights`` is empty."""
    return _write(output_dir, {"model_weights": _EdgeCaseGenerator(0).weights()})
