"""Parse formatted conversations to verify that turns are unchanged and report which text is included in the loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wattloom.functions.projection import with_columns_once
from wattloom.llm.chat import DEFAULT_TEMPLATE, ChatTemplate


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute lengths and SHA-256 digests per conversation, using only the formatter's output.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline. ``loss_sha256``
    hashes the unescaped segments included in the loss. Digests can't be computed part by part, so unlike in the
    formatter, all parts of a conversation must fit in one row. Only multi-part conversations are shuffled.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    part = struct("part", "text", concat_ws("", loss_texts).alias("masked"), "status")
    multipart = (
        formatted.filter("parts > 1")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(part)))
    )
    conversations = (
        formatted.filter("parts = 1")
        .select("conv_id", array(part).alias("parts"))
        .union(multipart)
    )
    text = concat_ws("", "parts.text")
    parsed = with_columns_once(
        conversations,
        turns=template.parse(text),
        trained=template.unescaped(concat_ws("", "parts.masked")),
    )

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", transform("turns", serialize_turn)), 256).alias(
            "turns_sha256"
        ),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(text).cast("long").alias("formatted_chars"),
        col("parts")[0]["status"].alias("status"),
    )
