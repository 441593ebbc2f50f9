"""JSON operations that Spark's built-in functions don't support: patching documents and parsing bodies they reject."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa

DOCUMENTS_PER_BATCH = 64


def patch_registries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each row's ``metrics_json`` into its ``json_text`` and drop the ``metrics_json`` column.

    Output batches have at most ``DOCUMENTS_PER_BATCH`` rows, regardless of the input batch size.
    """
    for batch in batches:
        for start in range(0, len(batch), DOCUMENTS_PER_BATCH):
            chunk = batch.slice(start, DOCUMENTS_PER_BATCH)
            texts = map(
                with_metrics,
                chunk["json_text"].to_pylist(),
                chunk["metrics_json"].to_pylist(),
            )
            field_index = chunk.schema.get_field_index("json_text")
            field = chunk.schema.field("json_text")
            yield chunk.set_column(
                field_index, field, pa.array(list(texts), field.type)
            ).drop_columns("metrics_json")


def with_metrics(json_text: str, metrics_json: str) -> str:
    """Return the document with ``metrics_json``, a JSON object keyed by model id, merged into each model's last node."""
    document = json.loads(json_text)
    pending_metrics = json.loads(metrics_json)
    for node in reversed(document["@graph"]):
        if (
            isinstance(node, dict)
            and node.get("type") == "MLModel"
            and str(node.get("id")) in pending_metrics
        ):
            _get_member(node, "metrics").setdefault("type", "Property")
            _get_member(node["metrics"], "value").update(
                pending_metrics.pop(str(node["id"]))
            )
    return json.dumps(
        document,
        indent=2 if "\n" in json_text else None,
        ensure_ascii=json_text.isascii(),
    )


def body_members(texts: pa.Array) -> pa.Array:
    """Return the flattened attributes of each entity in a body's ``data``, or null if the body isn't a JSON object."""
    field_names = ("name", "type", "number", "text", "observedAt", "unitCode")
    member_type = pa.struct(
        [
            (name, pa.float64() if name == "number" else pa.string())
            for name in field_names
        ]
    )
    return pa.array(
        [text and _entities(text) for text in texts.to_pylist()],
        pa.list_(pa.list_(member_type)),
    )


def without_repeated_keys(texts: pa.Array) -> pa.Array:
    """Deduplicate object keys in each JSON text, keeping the last value. Invalid JSON becomes null."""

    def deduplicate_keys(text: str) -> str | None:
        try:
            return json.dumps(json.loads(text, parse_constant=_reject_json_constant))
        except (ValueError, RecursionError):
            return None

    return pa.array(
        [text and deduplicate_keys(text) for text in texts.to_pylist()], pa.string()
    )


def _entities(text: str) -> list | None:
    try:
        body = json.loads(text, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(body, dict):
        return None
    entities = body["data"] if isinstance(body.get("data"), list) else []
    return [
        (
            [_flatten_attribute(*member) for member in entity.items()]
            if isinstance(entity, dict)
            else None
        )
        for entity in entities
    ]


def _flatten_attribute(name: str, attribute: object) -> tuple:
    def sanitize_string(value: object) -> str | None:
        return (
            re.sub(r"[\ud800-\udfff]", "?", value) if isinstance(value, str) else None
        )

    fields = attribute if isinstance(attribute, dict) else {"value": attribute}
    attr_type, value, *metadata = map(
        fields.get, ("type", "value", "observedAt", "unitCode")
    )
    return (
        sanitize_string(name),
        sanitize_string(attr_type),
        value if isinstance(value, float) else None,
        sanitize_string(value),
        *map(sanitize_string, metadata),
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _get_member(parent: dict, name: str) -> dict:
    if not isinstance(parent.get(name), dict):
        parent[name] = {}
    return parent[name]
