"""Tests for domain posteriors and for sampling rates whose expected token totals match targets."""

from collections import Counter

import numpy as np
import pytest

from staymetrics.llm import recipe
from staymetrics.llm.domains import DomainClassifier
from staymetrics.llm.mixing import Mixture
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows, generate_prose, split_words
from tests.plans import get_physical_plan

COLUMNS = ", lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for n in range(1_000, 1_900):
        lang = ["en", "en", "en", "de", "fr"][n % 5]
        source = ["web", "web", "news", None][n % 4]
        rows.append((n, generate_prose(n, 100 + n % 90, lang), lang, source))
    rows += [
        (n, f"{generate_prose(n, 60)} {generate_prose(n, 60, 'fr')}", None, "web")
        for n in range(100, 130)
    ]
    return documents(
        spark, [*rows, *((*row, None, None) for row in edge_case_rows())], COLUMNS
    )


@pytest.fixture(scope="module")
def classifier(docs):
    labels_df = docs.filter("doc_id < 1500").selectExpr("doc_id", "lang AS domain")
    return DomainClassifier.fit(docs, labels_df, max_documents=200)


def test_posteriors_classify_unseen_texts_and_split_on_mixed_languages(
    docs, classifier
):
    assert classifier.domains == ("de", "en", "fr")
    rows = docs.select(
        "doc_id", "lang", "text", classifier.describe().alias("found")
    ).collect()
    assert all(row.found.n_tokens == len(split_words(row.text)) for row in rows)
    assert all(
        classifier.domains[np.argmax(r.found.posteriors)] == r.lang
        for r in rows
        if r.lang
    )
    mixed_posteriors = np.mean(
        [row.found.posteriors for row in rows if row.doc_id in range(100, 130)], axis=0
    )
    assert mixed_posteriors[0] < 0.05 and min(mixed_posteriors[1:]) > 0.2
    assert [row.found.posteriors for row in rows if row.doc_id == 1] == [[1 / 3] * 3]


def test_expected_totals_match_targets_and_sample_matches_rates(docs, classifier):
    domain_weights = {"de": 2, "en": 1, "fr": 1}
    source_weights = {"web": 1, "news": 2, None: 1}
    mixture = Mixture.fit(docs, classifier, domain_weights, source_weights, max_rate=8)
    rows = mixture.rates().collect()
    total_tokens = sum(row.n_tokens for row in rows)
    tokens_by_domain = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rows
    )
    assert tokens_by_domain / total_tokens == pytest.approx(
        [0.5, 0.25, 0.25], abs=0.002
    )
    news_rows = [row for row in rows if row.source == "news"]
    assert sum(
        row.rate * row.n_tokens for row in news_rows
    ) / total_tokens == pytest.approx(0.5, abs=0.002)
    assert sum(
        row.copies * row.n_tokens for row in news_rows
    ) / total_tokens == pytest.approx(0.5, abs=0.03)
    assert all(0 <= row.rate <= 8 and abs(row.copies - row.rate) < 1 for row in rows)
    for total in mixture.totals.collect():
        assert total.expected_tokens == pytest.approx(total.target_tokens, rel=0.01)

    sample_df = mixture.sample(docs)
    assert sample_df.dtypes == docs.dtypes and set(bag(sample_df)) <= set(bag(docs))
    expected_counts = Counter((row.doc_id,) for row in rows for _ in range(row.copies))
    assert bag(sample_df.select("doc_id")) == expected_counts


def test_meets_per_source_targets_with_thousands_of_sources(
    spark, classifier, settings
):
    source_sizes = {f"site{n}": 1 + n % 4 for n in range(3_000)}
    rows = [
        (n, "the " * size, None, source)
        for n, (source, size) in enumerate(source_sizes.items())
    ]
    rows += [(-n, "the", None, "hot") for n in range(1, 2_501)]
    docs = documents(spark, rows, COLUMNS)
    mixture = Mixture.fit(docs, classifier, 1.0, 0.5)

    source_sizes["hot"] = 2_500
    scale = sum(source_sizes.values()) / sum(
        size**0.5 for size in source_sizes.values()
    )
    rates = mixture.rates().collect()
    assert [row.rate for row in rates] == pytest.approx(
        [scale / source_sizes[row.source] ** 0.5 for row in rates], abs=0.005
    )
    unseen_df = documents(spark, [(n, "the", None, "new") for n in range(100)], COLUMNS)
    assert mixture.sample(unseen_df).count() == 100
    assert get_physical_plan(mixture.sample(unseen_df)).count("ArrowEvalPython") == 1
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    expected_counts = Counter((row.doc_id,) for row in rates for _ in range(row.copies))
    assert bag(mixture.sample(docs).select("doc_id")) == expected_counts


def test_infeasible_target_is_approximated_within_rate_bounds(docs, classifier, caplog):
    mixture = Mixture.fit(docs, classifier, 1.0, {"news": 1}, budget=0.9, max_rate=1)
    rows = mixture.rates().collect()
    assert {row.rate for row in rows if row.source == "news"} == {1}
    assert all(0 <= row.rate < 0.6 for row in rows if row.source != "news")
    assert "a target is missed" in caplog.text


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)], [(1, "no label", None, "web")]]
)
def test_handles_input_without_rows_tokens_or_labels(spark, rows):
    docs = documents(spark, rows, COLUMNS)
    mixture = recipe.build_balanced_mixture(docs)
    rates = mixture.rates().collect()
    assert [row.rate for row in rates] == [recipe.MIXTURE_BUDGET] * len(rows)
    assert mixture.sample(docs).count() == sum(row.copies for row in rates)
