"""Scanning every version of every file for credentials without scanning any content twice, in DataFrame functions.

Contents are addressed by their SHA-256. A ledger records which rules have been run on which blob and what they found.
A scan reads only blobs that lack some rule, runs only the rules they lack, and joins the findings back to every path
and version that holds the blob. Changing a rule changes its version, so just that rule is run again. The ledger holds
positions, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from tillcast.functions.arrays import scan
from tillcast.functions.literals import literal, literal_array, struct_of
from tillcast.llm.documents import TEXT_EXPR
from tillcast.operators.columns import aggregate, extend, project
from tillcast.operators.joins import join_dimension
from tillcast.sources.scratch import materialize
from tillcast.sources.stored import StoredTable

_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"
_BLOB_HASH_SQL = f"unhex(sha2({TEXT_EXPR}, 256))"


@dataclass(frozen=True)
class SecretRule:
    """A Java pattern that never matches the empty string. Matches are leftmost and do not overlap one another.

    A match is dropped afterwards if its ``group`` has fewer than ``least_chars`` characters.
    """

    kind: str
    pattern: str
    least_chars: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic shapes of secrets: a value given to a telling name, a cloud access key id, a long hexadecimal number.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least_chars=6,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Published formats of particular credentials.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _let_binding(name: str, value: str, body: str) -> str:
    """``body`` with ``value`` computed once, where a lambda inside it would compute it per element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _findings_sql(rule: SecretRule) -> str:
    """A rule's matches in ``text``. Each ends at the summed lengths of the matches so far and the gaps before them."""
    pattern = literal(rule.pattern)
    matches = (
        f"zip_with(regexp_extract_all(text, {pattern}, 0), regexp_extract_all(text, {pattern}, {rule.group}), "
        f"(whole, part) -> struct(length(whole) AS size, length(part) >= {rule.least_chars} AS counts))"
    )
    steps = f"zip_with(split(text, {pattern}, -1), matches, (gap, found) -> length(gap) + found.size)"
    span = f"struct({literal(rule.version)} AS rule, ends[n + 1] - found.size AS start, ends[n + 1] AS end)"
    spans = f"array_compact(transform(matches, (found, n) -> IF(found.counts, {span}, NULL)))"
    ends = scan("steps", "0", lambda total, step: f"{total} + {step}")
    located = _let_binding(
        "matches",
        matches,
        _let_binding("steps", steps, _let_binding("ends", ends, spans)),
    )
    return f"IF(array_contains(rules, {literal(rule.version)}) AND text RLIKE {pattern}, {located}, array())"


class SecretLedger(StoredTable):
    """The ledger in one folder: a row per blob and scan, with the ``rules`` that were run and their ``findings``."""

    def scan(
        self,
        versions: DataFrame,
        identity: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Bring the ledger up to date with the ``text`` of all rows, and report on each of them.

        ``identity`` names the columns that tell where a text is from, such as a path and a commit. The result has them
        as the fields of ``place``, then ``blob`` and ``spans``: the ``kind``, ``start`` and exclusive ``end`` of each
        finding in code points, ordered by start and then as the rules are. Spans of different kinds may overlap. A null
        text is the empty blob and has none. Repeated rows are each reported, and null identities are kept.
        """
        addressed = project(
            versions, place=struct_of(identity), blob=_BLOB_HASH_SQL, text=TEXT_EXPR
        )
        places = materialize(addressed.drop("text"), "blob-places")
        unseen = materialize(self._unseen(places, rules), "unseen-blobs")
        if not unseen.isEmpty():
            # A blob is fetched from one of its places only, so its copies neither meet in one task nor are scanned.
            at = ["blob", "holder"]
            fetched = extend(addressed, holder="xxhash64(place)").join(unseen, at)
            found = f"CAST(concat({', '.join(map(_findings_sql, rules))}) AS {_FINDINGS_TYPE})"
            entries = project(fetched, [*at, "rules"], findings=found).dropDuplicates(
                at
            )
            self.append(entries.drop("holder"), f"scan-{uuid.uuid4().hex}")
        reported = join_dimension(
            places, materialize(self._spans(rules), "blob-spans"), ["blob"]
        )
        return project(
            reported,
            ["place"],
            blob="lower(hex(blob))",
            spans="coalesce(spans, array())",
        )

    def _unseen(self, places: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """The blobs that some rule has not been run on, each with those ``rules`` and the hash of one place."""
        blobs = aggregate(places, ["blob"], holder="min(xxhash64(place))")
        done = aggregate(
            self.read_or_empty(_LEDGER_SCHEMA),
            ["blob"],
            done="flatten(collect_list(rules))",
        )
        lacking = f"array_except({literal_array(rule.version for rule in rules)}, coalesce(done, array()))"
        return project(
            blobs.join(done, "blob", "left"), ["blob", "holder"], rules=lacking
        ).filter("size(rules) > 0")

    def _spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """The findings of the given rules, for the blobs that have any."""
        findings = self.read_or_empty(_LEDGER_SCHEMA).selectExpr(
            "blob", "inline(findings)"
        )
        ranked = extend(
            findings,
            rank=f"int(array_position({literal_array(rule.version for rule in rules)}, rule))",
        )
        kind = f"element_at({literal_array(rule.kind for rule in rules)}, span.rank)"
        ordered = "sort_array(collect_list(struct(start, rank, end)))"
        spans = f"transform({ordered}, span -> struct({kind} AS kind, span.start AS start, span.end AS end))"
        return aggregate(ranked.filter("rank > 0"), ["blob"], spans=spans)
