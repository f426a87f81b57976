"""Tests for redacting PII and correlated terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import regex

from macrotide.llm import queries
from macrotide.llm.identifiers import IDENTIFIER_RULES, build_protected_terms_rule
from macrotide.llm.sanitise import sanitise
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    read_table_rows,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
COMMON_WORDS = "the a of to and write market river stone cloud green open".split()


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def identifiers_in(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind in PII_PATTERNS
        for match in re.finditer(PII_PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_sensitive_spans(texts: list[str]) -> list[list[tuple]]:
    """Return the term spans sanitised under the default settings, computed by brute force."""
    terms_by_doc, contexts_by_doc = [], []
    for text in texts:
        spans, masked_text = identifiers_in(text), text
        for _, start, end in spans:
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        doc_terms = [
            (m[0].lower(), *m.span())
            for m in regex.finditer(r"[\p{L}\p{M}\p{N}]+", masked_text)
        ]
        contexts = defaultdict(tuple)
        for kind, start, end in spans:
            context = tuple(
                term for term, a, b in doc_terms if start - 80 <= a and b <= end + 80
            )
            contexts[kind, text[start:end]] += context
        terms_by_doc.append(doc_terms)
        contexts_by_doc.append(contexts)

    term_doc_freq = Counter(
        term for doc_terms in terms_by_doc for term in {span[0] for span in doc_terms}
    )
    entity_doc_freq = Counter(
        entity for contexts in contexts_by_doc for entity in contexts
    )
    cooccurrences = defaultdict(list)
    for entity, context in (
        item for contexts in contexts_by_doc for item in contexts.items()
    ):
        for term in set(context):
            cooccurrences[entity, term].append(context)

    def meets_pmi_threshold(entity: tuple, term: str) -> bool:
        pmi = math.log(
            len(cooccurrences[entity, term])
            * len(texts)
            / (entity_doc_freq[entity] * term_doc_freq[term])
        )
        return pmi >= math.log(len(texts) / entity_doc_freq[entity]) / 1.2

    distinct_context_counts = {
        pair: len(set(contexts)) for pair, contexts in cooccurrences.items()
    }
    global_terms = {
        term
        for (entity, term), count in distinct_context_counts.items()
        if count >= 3
        and 2 * count > term_doc_freq[term]
        and meets_pmi_threshold(entity, term)
    }
    results = []
    for doc_terms, contexts in zip(terms_by_doc, contexts_by_doc):
        local_terms = {
            t for e, ts in contexts.items() for t in ts if meets_pmi_threshold(e, t)
        }
        results.append(
            [
                ("term", a, b)
                for term, a, b in doc_terms
                if term in local_terms | global_terms
            ]
        )
    return results


def generate_filler_text(seed: int, num_words: int = 30) -> str:
    return " ".join(random.Random(seed).choices(COMMON_WORDS, k=num_words))


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = ["a.b@x.org", "@", "x_y", "10.0.0.255", "256", "0001", *".- +()7"]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "+378282246310005",
        "😀",
        "\ufeff",
        "\n",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 9)))) for i in range(1_500)
    ]
    rows += [(2000, "a@b.c_d@e.f"), (2001, "1.2.3.4, " * 20_000)]
    clean_rows = make_edge_case_rows() + [
        (2002, "1 " * 50_000),
        (2003, "y" * 50_000 + " @ 1.1" + "1" * 50_000),
    ]
    result = (
        sanitise(create_documents_df(spark, rows + clean_rows)).toArrow().to_pylist()
    )

    def get_identifier_spans(spans: list[dict]) -> list[tuple]:
        return [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "term"
        ]

    expected = [(i, identifiers_in(text)) for i, text in rows] + [
        (i, []) for i, _ in clean_rows
    ]
    assert sort_rows(
        (row["doc_id"], get_identifier_spans(row["spans"])) for row in result
    ) == sort_rows(expected)
    unredacted_rows = {
        (row["doc_id"], row["text"]) for row in result if not row["spans"]
    }
    assert unredacted_rows >= {(doc_id, text or "") for doc_id, text in clean_rows}
    assert (
        next(row["text"] for row in result if row["doc_id"] == 2001)
        == "[IP], " * 20_000
    )


def test_sensitive_terms_are_generalised_or_removed(spark):
    def make_message_rows(name: str, address: str, signature: str) -> list[tuple]:
        return [
            (
                i,
                f"{name} {generate_filler_text(i, 4)} {address} {generate_filler_text(i)} {signature}",
            )
            for i in range(6)
        ]

    message_rows = make_message_rows("Marlow Zzyx", "mz@x.org", "zzyx")
    duplicate_rows = [(10 + i, "the Quuxley 10.1.1.1") for i in range(9)]
    clean_rows = [(100 + i, generate_filler_text(100 + i)) for i in range(300)]
    cases = [
        (20, "write to Marlow"),
        (21, "write to Quuxley"),
        (22, "😀\ufeff the +378282246310005\ufeff and Marvo"),
        (23, "the Hay Fever of a qqq"),
    ]
    rules = [*IDENTIFIER_RULES, build_protected_terms_rule("hay fever")]
    result = sanitise(
        create_documents_df(spark, message_rows + duplicate_rows + clean_rows + cases),
        rules,
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        *make_message_rows("mar* [REMOVED]", "[EMAIL]", "[REMOVED]"),
        *((doc_id, "the [REMOVED] [IP]") for doc_id, _ in duplicate_rows),
        (20, "write to mar*"),
        (21, "write to Quuxley"),
        (22, "😀\ufeff the [PHONE]\ufeff and mar*"),
        (23, "the [PROTECTED] of a [REMOVED]"),
        *clean_rows,
    ]


def test_query_matches_brute_force(spark, sample_folder):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda s: s[1])
        )

    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_folder, "documents", "doc_id", "text"))
    )
    expected = []
    for doc_id, identifier_spans, term_spans in zip(
        doc_ids, map(identifiers_in, texts), find_sensitive_spans(texts)
    ):
        counts = (
            sum(span[0] == kind for span in identifier_spans) for kind in PII_PATTERNS
        )
        digest = hashlib.sha256(format_spans(identifier_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans(identifier_spans + term_spans),
                len(term_spans),
            )
        )
    result = queries.personal_data_spans(spark, sample_folder).drop("sanitised_sha256")
    assert collect_sorted_rows(result) == expected
    assert any(row[-1] for row in expected)
