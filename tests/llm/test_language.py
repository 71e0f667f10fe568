import re
import zlib
from collections import Counter

import numpy as np
import pytest

from chartlens.llm import language, queries
from chartlens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tests.support import read_raw_rows, rows

SCHEMA = "doc_id long, text string, lang string"
# Ten synthetic languages, so the language bitmask needs more than one byte.
SYLLABLES = {
    f"x{c}": " ".join(c + vowel for vowel in "aeiou") + " an" for c in "bdfgkmprtж"
}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (i, prose(i, 100, SYLLABLES[lang]), lang) for lang in SYLLABLES for i in (1, 2)
    ]
    examples += [(3, None, "xb"), (None, "", "xb"), (4, prose(4), None), examples[0]]
    return fit_language_model(
        with_clashing_columns(create_local_df(spark, examples, SCHEMA))
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {d["doc_id"]: d["lang"] for d in read_raw_rows(sample_dir, "documents")}
    result = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


def test_model_is_independent_of_partitioning(spark):
    langs = list(SYLLABLES)
    examples = [
        (i, prose(i % 5, 60, SYLLABLES[lang]), lang) for lang in langs for i in range(7)
    ]
    docs = create_local_df(spark, examples + examples[:1] * 500, SCHEMA)
    expected, actual = (fit_language_model(docs.repartition(n)) for n in (1, 7))
    assert expected.languages == actual.languages and np.array_equal(
        expected.masks, actual.masks
    )


def test_scores_match_exact_ngram_reference(spark, model):
    def extract_ngrams(text: str) -> list[str]:
        words = [f" {word} " for word in re.findall(r"\w+", text.lower())]
        ngrams = (
            w[i : i + n]
            for w in words
            for n in (1, 3, 5)
            for i in range(len(w) - n + 1)
        )
        return [ngram for ngram in ngrams if ngram != " "]

    ngram_counts = {
        lang: Counter(
            extract_ngrams(f"{prose(1, 100, syllables)} {prose(2, 100, syllables)}")
        )
        for lang, syllables in SYLLABLES.items()
    }

    def is_typical(ngram: str, lang: str) -> bool:
        freqs = {
            other: counts[ngram] / counts.total()
            for other, counts in ngram_counts.items()
        }
        return freqs[lang] > 0 and freqs[
            lang
        ] * language.MAX_CROSS_LANGUAGE_RATIO >= max(freqs.values())

    langs = list(SYLLABLES)
    mixes = (
        f"{SYLLABLES[a]} {SYLLABLES[a]} {SYLLABLES[b]} zu"
        for a, b in zip(langs, langs[3:])
    )
    texts = [prose(seed, 150, mix) for seed, mix in enumerate(mixes)]
    predictions = identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    for row in predictions:
        hit_rates = {
            lang: np.mean([is_typical(g, lang) for g in extract_ngrams(row.text)])
            for lang in langs
        }
        assert row.lang_pred == max(hit_rates, key=hit_rates.get)
        assert row.score == pytest.approx(hit_rates[row.lang_pred], abs=1e-3)


def test_combining_marks_count_only_within_words(spark, model):
    def count_longest_ngrams(text: str) -> int:
        return len(
            list(language._hash_ngrams([text], language._build_letter_table()))[-1][1]
        )

    assert count_longest_ngrams("किताबें") == count_longest_ngrams("abcdefg")
    emoji_df = make_documents_df(
        spark, [(1, "\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16}")]
    )
    assert rows(identify_languages(emoji_df, model), "lang_pred", "score") == [
        ("und", 0)
    ]


def test_supports_more_than_eight_languages(spark, model):
    docs = make_documents_df(
        spark,
        enumerate(prose(9, 8, syllables).upper() for syllables in SYLLABLES.values()),
    )
    assert rows(identify_languages(docs, model), "doc_id", "lang_pred") == [
        *enumerate(SYLLABLES)
    ]


def test_handles_edge_case_texts(spark, model):
    long_mixed_text = prose(1, 60_000, SYLLABLES["xd"]) + prose(
        2, 90_000, SYLLABLES["xk"]
    )
    texts = [None, "", "12 -- 3½ 😀", "漢字漢字", "an", long_mixed_text]
    docs = with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), *[(None, "Mama")] * 2])
    )
    predictions = rows(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert [row[1:] for row in predictions[:4]] == [
        ("und", 0),
        ("und", 0),
        ("und", 0),
        ("xb", 0),
    ]
    assert [lang for _, lang, _ in predictions[5:]] == ["xk", "xm", "xm"]

    filtered_df = filter_by_language(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "score") == [
        (i, "extra") for i in (4, 5, None, None)
    ]
    assert rows(filter_by_language(docs, model, languages=["xk"]), "doc_id") == [(5,)]


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    def collect_ngram_hashes():
        chunks = language._hash_ngrams(
            ["Ab cdefg", "", "h", "ij, klm"], language._build_letter_table()
        )
        return sorted(pair for chunk in chunks for pair in zip(*chunk))

    expected = collect_ngram_hashes()
    monkeypatch.setattr(language, "CHARS_AT_A_TIME", 3)
    assert collect_ngram_hashes() == expected
    assert sum(doc_index == 2 for doc_index, _ in expected) == 2


def test_saturated_bloom_filter_does_not_bias_prediction(spark, model):
    noise = np.random.default_rng(0).random(model.masks.shape[1]) < 0.85
    masks = model.masks.copy()
    masks[0] |= noise
    text = (
        prose(1, 300, SYLLABLES["xk"])
        + " "
        + prose(2, 600, " ".join("αβγδεζηθικλμνξοπ"))
    )
    docs = make_documents_df(spark, [(1, text)])
    saturated_model = LanguageModel(model.languages, masks)
    assert saturated_model.false_positive_rates()[0] > 0.6
    assert identify_languages(docs, saturated_model).first().lang_pred == "xk"


def test_training_sample_includes_rare_languages(spark):
    examples = [(i, prose(i, 30, SYLLABLES["xb"]), "xb") for i in range(300)]
    examples.append((300, prose(0, 30, SYLLABLES["xd"]), "xd"))
    docs = create_local_df(spark, examples, SCHEMA)
    predictions_df = identify_languages(
        docs, fit_language_model(docs, docs_per_language=10)
    )
    assert predictions_df.filter("lang != lang_pred").count() == 0


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    empty_model = fit_language_model(create_local_df(spark, [], SCHEMA))
    docs = make_documents_df(spark, [(1, "text"), (2, "...")])
    assert (
        rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(filter_by_language(docs, empty_model), "doc_id") == [(1,)]
