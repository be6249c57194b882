"""Tests for removing repeated sentence spans, checked against a brute-force index of all spans."""

import random
from itertools import pairwise

import pyarrow.parquet as pq

from tests.llm.support import words
from tests.support import rows
from wattshed.llm import queries
from wattshed.llm.repeated_spans import (
    SpanRule,
    remove_repeated_spans,
    sentence_bounds,
    split_sentences,
)

CLAUSE_RULE = SpanRule(clause_words=7)


def sentences(count: int, seed: int, length: int = 8) -> str:
    return "".join(
        " ".join(words(length, 1000 * seed + n)) + ". " for n in range(count)
    )


def reference_split_sentences(text: str) -> list[str]:
    """Split text into sentences character by character, independently of the library's splitter."""
    segments = []
    for character in text.lstrip():
        stripped = segments[-1].rstrip() if segments else ""
        trailing_whitespace = segments[-1][len(stripped) :] if segments else "\n"
        ends_sentence = trailing_whitespace and stripped.rstrip("\"')]»”’").endswith(
            tuple(".!?…")
        )
        if not character.isspace() and (
            ends_sentence
            or "\n" in trailing_whitespace
            or stripped.endswith(tuple("。！？"))
        ):
            segments.append("")
        segments[-1] += character
    return segments


def brute_force_remove_spans(texts: list[str], rule: SpanRule) -> list[str]:
    def meets_min_length(window: list[str]) -> bool:
        word_count = sum(len(sentence.split()) for sentence in window)
        return word_count >= rule.enough_words or (
            len(window) >= rule.sentences and word_count >= rule.min_words
        )

    seen_spans, cleaned_texts = set(), []
    for text in texts:
        segments, removed_indices, indent = (
            reference_split_sentences(text),
            set(),
            len(text) - len(text.lstrip()),
        )
        for start in range(len(segments)):
            for end in range(
                start + 1, min(start + rule.enough_words, len(segments)) + 1
            ):
                window = segments[start:end]
                if meets_min_length(window) and not (
                    meets_min_length(window[1:]) and meets_min_length(window[:-1])
                ):
                    span = tuple(tuple(sentence.split()) for sentence in window)
                    removed_indices.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        cleaned_texts.append(
            text[:indent]
            + "".join(
                segment
                for index, segment in enumerate(segments)
                if index not in removed_indices
            )
        )
    return cleaned_texts


def test_detects_sentence_boundaries():
    text = ' He said "No." Pi is 3.14!\n\nA line\nΩ? 你好。再见'
    segments = [text[start:end] for start, end in pairwise(sentence_bounds(text))]
    assert segments == [
        'He said "No." ',
        "Pi is 3.14!\n\n",
        "A line\n",
        "Ω? ",
        "你好。",
        "再见",
    ]


def test_keeps_first_occurrence_and_ignores_short_repeats(corpus):
    passage = sentences(5, 1)
    prefix = "Ünï 😀 opens. "
    suffix = sentences(2, 3)
    docs = [
        (9, prefix + passage.replace(" ", "  ") + suffix),
        (4, passage + "Yes. No. Yes. "),
        (6, "Yes. No. Yes. " + sentences(2, 1)),
    ]
    end = len(prefix) + len(passage.replace(" ", "  "))
    assert rows(remove_repeated_spans(corpus(docs))) == [
        (*docs[1], 0, []),
        (*docs[2], 0, []),
        (9, prefix + suffix, end - len(prefix), [(len(prefix), end)]),
    ]


def test_random_texts_with_frequent_shared_passage_match_brute_force(corpus):
    rng = random.Random(2)
    rule = SpanRule(sentences=3, min_words=8, enough_words=12)
    sentence_pool = [
        sentences(1, n, length) for n, length in enumerate([1, 1, 2, 3, 4, 5, 7, 13])
    ]
    texts = [
        "".join(rng.choices(sentence_pool, k=rng.randint(0, 14))) for _ in range(120)
    ]
    texts[::3] = [text + sentences(4, 99) for text in texts[::3]]
    actual = rows(remove_repeated_spans(corpus(texts).repartition(4), rule))
    assert [row[1] for row in actual] == brute_force_remove_spans(texts, rule)
    assert all(len(text) - len(row[1]) == row[2] for text, row in zip(texts, actual))


def test_sentences_of_any_length_are_not_partially_removed(corpus):
    shared_words = words(40, 1)
    texts = [
        " ".join([*words(length - 40, length), *shared_words]) + "."
        for length in (45, 49, 50, 400)
    ]
    actual = rows(remove_repeated_spans(corpus(texts * 2)), "doc_id", "text")
    assert [text for _, text in actual] == [*texts, "", "", "", ""]


def test_removes_repeated_text_without_spaces(corpus):
    # Synthetic sentences of ten Han characters each.
    text = "".join(
        "".join(chr(0x4E00 + 10 * n + i) for i in range(10)) + "。" for n in range(15)
    )
    actual = rows(
        remove_repeated_spans(
            corpus([text, "你好。" + text, "你好。再见。", "你好。再见。"])
        ),
        "doc_id",
        "text",
    )
    assert [cleaned_text for _, cleaned_text in actual] == [
        text,
        "你好。",
        "你好。再见。",
        "你好。再见。",
    ]


def test_splits_long_sentence_losslessly_into_clauses_within_word_limit():
    for sentence_words in (words(300, 5), ["same"] * 300, ["to", "and", "fro"] * 100):
        text = "A short one. " + "\N{NO-BREAK SPACE} ".join(sentence_words)
        segments = list(split_sentences(text, CLAUSE_RULE))
        assert "".join(text[start:end] for start, end, _ in segments) == text
        assert all(
            1 <= len(clause) <= CLAUSE_RULE.clause_words for _, _, clause in segments
        )


def test_always_detects_fifty_shared_words_without_punctuation(corpus):
    def make_padded_passage(passage_seed: int, padding_seed: int) -> str:
        return " ".join(
            [
                *words(padding_seed % 11, padding_seed),
                *words(50, passage_seed),
                *words(padding_seed % 13, padding_seed + 5000),
            ]
        )

    originals, duplicates = (
        [make_padded_passage(n, offset + n) for n in range(200)]
        for offset in (1000, 2000)
    )
    actual = [
        row[1]
        for row in rows(
            remove_repeated_spans(corpus(originals + duplicates), CLAUSE_RULE)
        )
    ]
    assert actual[:200] == originals
    assert all(
        25 <= len(text.split()) - len(cleaned_text.split()) <= 50
        for text, cleaned_text in zip(duplicates, actual[200:])
    )


def test_handles_edge_case_rows(corpus, cluttered):
    passage = sentences(4, 1)
    long_text = sentences(20_000, 7)
    docs = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, passage),
        (3, passage),
        (None, passage),
        (4, long_text + passage),
        (4, "x"),
    ]
    cleaned_df = remove_repeated_spans(
        cluttered(corpus([*docs, (5, sentences(3, 2) * 2)]))
    )
    expected = [(0, ""), *docs[1:5], (4, long_text), (4, "x"), (5, sentences(3, 2))]
    assert rows(cleaned_df, "doc_id", "text") == sorted(expected)
    assert rows(remove_repeated_spans(corpus([]))) == []


def test_sample_data_matches_brute_force(spark, data_dir):
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    actual = rows(queries.documents_without_repeated_spans(spark, data_dir))
    assert [row[1] for row in actual] == brute_force_remove_spans(texts, SpanRule())
