"""Tests for text normalization, lexicon matching and training. The insults and their obfuscations are synthetic."""

from __future__ import annotations

import math
from itertools import product
from random import Random

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    words,
)
from wattledger.llm import queries
from wattledger.llm.lexicon import LexiconMatcher, normalize_text
from wattledger.llm.tables import read_table
from wattledger.llm.toxicity import EXCEPTIONS, INSULTS, ToxicityModel, train_toxicity


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    documents_df = create_documents_df(spark, enumerate(texts))
    return [
        score
        for _, score in sorted(
            documents_df.select("doc_id", model.score(documents_df["text"])).collect()
        )
    ]


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("You IDIOT!! idiot", 2),
        ("1d10t m0r0n $tup!d 1oser jack@ss a$$hole", 6),
        ("іdіоt МОRОN ｓｃｕｍ 𝐥𝐨𝐬𝐞𝐫 stu\u200bpid", 5),
        ("“moron”—loser$$$ stupid!!really scum!really", 4),
        ("shut\n  up", 1),
        ("oxymoron closer idiotic", 0),
        ("pond scum is not stupid, and IDIOT-proof", 0),
        ("pond scum, you scum", 1),
        ("", 0),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, matches):
    assert len(LexiconMatcher(INSULTS, EXCEPTIONS).find(text)[0]) == matches


def test_preserves_accents_and_matches_stems_as_prefixes():
    assert normalize_text("Re\u0301EL, reel") == "réel reel"
    assert LexiconMatcher(["gro*", "grob"]).find("agro grob groan") == (
        [(4, 0), (4, 1), (9, 0)],
        3,
    )
    assert LexiconMatcher([]).find("anything") == ([], 1)


def test_scores_decrease_with_length_and_handle_null_or_empty_text(spark):
    model = ToxicityModel({"gro*": 0.5, "grob": 1.0}, midpoint=0.1)
    texts = [
        "grob",
        "groan a b c",
        "grob" + " calm" * 99,
        "grob" + " calm" * 89_999,
        "calm",
        "",
        None,
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        [1 / 1.1, 0.25 / 0.35, 0.5, 1 / 31, 0, 0, 0]
    )


def test_learns_words_and_stems_from_labels(spark):
    rng, rows, labels = Random(4), [], []
    for doc_id in range(400):
        insults = (
            ["blarg" if doc_id % 2 else f"grumb{rng.choice('aeiou')}"] * 2
            if doc_id % 5 == 0
            else []
        )
        rows.append(
            (doc_id, " ".join(rng.sample(words(rng, 60) + insults, 60 + len(insults))))
        )
        labels.append((doc_id, int(bool(insults))))
    labels += [(None, 1), (1, None), (0, 0), (900, 1), (903, 0), (905, 0)]
    documents_df = create_documents_df(spark, rows + make_edge_case_documents("calm"))
    model = train_toxicity(
        documents_df, table(spark, labels, "doc_id bigint, label int")
    )
    unseen_texts = [
        f"{generate_text(rng, 50)} {insults}"
        for insults in ("BL4RG blarg", "grumbly grumbish", "moron", "")
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, unseen_texts)] == [
        True,
        True,
        True,
        False,
    ]


def test_learns_thousands_of_equally_predictive_terms_of_any_length(spark):
    rng = Random(5)
    terms = [
        "呸",
        "z" * 80,
        *("".join(letters) + "q" for letters in product("bcdfghjkmnprst", repeat=3)),
    ][:2_500]
    toxic_docs = [
        terms[start::25] + words(rng, 20) for start in range(25) for _ in range(14)
    ]
    texts = [" ".join(rng.sample(tokens, len(tokens))) for tokens in toxic_docs] + [
        generate_text(rng, 60) for _ in range(1_000)
    ]
    labels_df = table(
        spark,
        enumerate([1] * len(toxic_docs) + [0] * 1_000),
        "doc_id bigint, label int",
    )
    assert (
        set(terms)
        <= train_toxicity(
            create_documents_df(spark, enumerate(texts)), labels_df
        ).weights.keys()
    )


def test_scores_match_brute_force(spark):
    rng = Random(6)
    vocabulary = "grob groan gro shut up not a grobe scum pond".split()
    weights = {"gro*": 0.6, "grob": 0.9, "shut up": 1.0, "up": 0.7, "scum": 0.8}
    model = ToxicityModel(weights, ["not a grob", "pond scum"])

    def reference_score(tokens: list[str]) -> float:
        def find_spans(entry: str) -> list[range]:
            n_words = len(entry.split())
            stem = entry.removesuffix("*")
            ngrams = enumerate(
                " ".join(tokens[start : start + n_words])
                for start in range(len(tokens))
            )
            match_starts = (
                start
                for start, ngram in ngrams
                if (ngram[: len(stem)] if stem != entry else ngram) == stem
            )
            return [range(start, start + n_words) for start in match_starts]

        exception_spans = [
            set(span) for phrase in model.exceptions for span in find_spans(phrase)
        ]
        max_weight_by_start = {}
        for term, weight in sorted(model.weights.items(), key=lambda item: item[1]):
            max_weight_by_start |= {
                span.start: weight
                for span in find_spans(term)
                if not any(set(span) <= exception for exception in exception_spans)
            }
        density = sum(max_weight_by_start.values()) / math.sqrt(len(tokens))
        return density / (density + model.midpoint)

    texts = [rng.choices(vocabulary, k=rng.randint(1, 300)) for _ in range(60)]
    assert score_texts(spark, model, list(map(" ".join, texts))) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_defaults_to_seed_lexicon_without_labels(spark):
    model = train_toxicity(
        create_documents_df(spark, []), table(spark, [], "doc_id bigint, label int")
    )
    assert model.weights == dict.fromkeys(INSULTS, 1.0)
    assert score_texts(spark, model, []) == []


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
