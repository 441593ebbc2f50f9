"""Incremental secret scanning of all text revisions, applying each rule to the same content only once.

A *blob* is a text identified by its SHA-256 hash. The ledger is a Parquet directory that records which rule versions
have scanned each blob and where they matched. It stores only offsets, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from wattloom.functions.projection import with_columns_once
from wattloom.llm.columns import stashed_name, or_empty, restore_columns, stash_columns
from wattloom.llm.secret_rules import DEFAULT_RULES, SecretRule
from wattloom.operators.bloom import BloomFilter
from wattloom.operators.lookup import USES, LookupTable
from wattloom.runtime import checkpoint_with_metrics, checkpoint_to_parquet
from wattloom.sources.files import make_dirs

_ENTRY_SCHEMA = "blob binary, versions array<string>, findings array<struct<version: string, start: long, end: long>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"version": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretLedger:
    """A ledger of scan results, scoped to a set of rules. Its directory is created if it doesn't exist.

    The ledger is append-only and each entry is valid on its own, so interrupted or concurrent scans
    leave it consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        ledger_dir: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        make_dirs(spark, ledger_dir)
        self._spark, self._folder = spark, ledger_dir
        self._rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self._rules])

    def entries(self) -> DataFrame:
        """Return one ``blob, versions, findings`` row per scan of a blob, including scans with other rules."""
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._folder)

    def scan(self, revisions: DataFrame) -> DataFrame:
        """Replace ``text`` with ``blob`` and ``secrets`` columns, scanning only what is missing from the ledger.

        Rows may represent any path at any revision. Other columns are preserved unless named ``blob`` or ``secrets``.
        ``secrets`` is an array of ``kind, start, end`` with code point offsets, sorted by start and then rule order.

        Texts are never truncated. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
        Duplicate texts and rows are scanned once and all receive the findings. Empty input returns an empty result.
        """
        hashed = checkpoint_to_parquet(
            stash_columns(revisions, blob=_content_hash("text")).drop(
                stashed_name(revisions, "text")
            ),
            "blobs",
        )
        blobs = hashed.groupBy("blob").agg(count("*").alias(USES))
        self._record_unseen(blobs, revisions.select(or_empty("text").alias("text")))

        joined = LookupTable(self._secrets().join(blobs, "blob"), "blob").attach_to(
            hashed
        )
        return restore_columns(
            joined.withColumn("secrets", coalesce("secrets", array())),
            revisions,
            "blob",
            "secrets",
        )

    def _record_unseen(self, blobs: DataFrame, texts: DataFrame) -> None:
        """Scan each blob with its pending (``due``) rules and append the results, shuffling as little text as possible.

        Texts that are definitely new and unique are scanned without a shuffle, and those definitely fully scanned
        are skipped. Only the rest are shuffled, once per task and blob, to look up their pending rules.
        """
        applied_versions = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("versions")).alias("done"))
        )
        pending_versions = array_except(
            self._versions, coalesce("done", array())
        ).alias("due")
        is_pending = size("due") > 0
        is_new_unique = (size("due") == len(self._rules)) & (col(USES) == 1)
        scan_status, pending_count, seen_or_duplicate_count = checkpoint_with_metrics(
            blobs.join(applied_versions, "blob", "left").select(
                "blob", USES, pending_versions
            ),
            count_if(is_pending),
            count_if(~is_new_unique),
        )
        if not pending_count:
            return
        pending = scan_status.filter(is_pending).select("blob", "due")
        seen_or_duplicate = BloomFilter(
            scan_status.filter(~is_new_unique).select("blob"), seen_or_duplicate_count
        )

        hashed = with_columns_once(texts, blob=_content_hash("text"))
        candidates = BloomFilter(pending.select("blob"), pending_count).possible(
            seen_or_duplicate.possible(hashed)
        )
        deduplicated = candidates.dropDuplicates(["blob"]).join(pending, "blob")
        to_scan = (
            seen_or_duplicate.absent(hashed)
            .withColumn("due", self._versions)
            .unionByName(deduplicated)
        )
        sanitized = to_scan.withColumn("text", make_valid_utf8("text"))
        scanned = sanitized.mapInArrow(
            partial(_apply_rules, rules=self._rules), _ENTRY_SCHEMA
        )
        scanned.write.parquet(self._folder, mode="append")

    def _secrets(self) -> DataFrame:
        """Return the current rules' findings for each blob that has at least one."""
        rule_position = array_position(self._versions, col("version")).cast("int")
        kind = element_at(lit([rule.kind for rule in self._rules]), col("place")).alias(
            "kind"
        )
        sorted_spans = sort_array(
            collect_set(
                struct("start", "place", struct(kind, "start", "end").alias("span"))
            )
        )
        findings = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("place", rule_position)
            .filter("place > 0")
        )
        return findings.groupBy("blob").agg(sorted_spans["span"].alias("secrets"))


def _content_hash(text_col: str) -> Column:
    return unhex(sha2(or_empty(text_col), 256))


def _apply_rules(
    batches: Iterator[pa.RecordBatch], rules: list[SecretRule]
) -> Iterator[pa.RecordBatch]:
    """Apply each row's pending rules, prefiltering with RE2 so only the few matching texts are searched for offsets."""
    for batch in batches:
        findings: list[list[tuple]] = [[] for _ in range(len(batch))]
        parent_indices = pc.list_parent_indices(batch["due"])
        versions = pc.list_flatten(batch["due"])
        for rule in rules:
            version = rule.version
            row_indices = parent_indices.filter(pc.equal(versions, version)).to_numpy()
            texts = (
                batch["text"]
                if len(row_indices) == len(batch)
                else batch["text"].take(row_indices)
            )
            for match_index in np.flatnonzero(
                pc.match_substring_regex(texts, rule.pattern)
            ):
                findings[row_indices[match_index]] += [
                    (version, *span) for span in rule.spans(texts[match_index].as_py())
                ]
        findings_array = pa.array(findings, _FINDINGS_TYPE)
        yield pa.record_batch(
            {
                "blob": batch["blob"],
                "versions": batch["due"],
                "findings": findings_array,
            }
        )
