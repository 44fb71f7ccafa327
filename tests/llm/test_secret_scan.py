"""Test secret scanning. All keys and passwords in this file are fake test data."""

import random
import string

import numpy as np
import pytest

from tellerworks.llm.char_network import CharNetwork, Excerpt
from tellerworks.llm.secret_model import fit_secret_model
from tellerworks.llm.secret_rules import find_candidates, is_harmless, find_rule_spans
from tellerworks.llm.secret_scan import find_secrets, label_by_rules
from tellerworks.plans.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.rows import row_multiset, index_by_key, values

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"


def key(seed, length=32, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def long_word(seed):
    return (
        generate_text(seed, 14).encode("ascii", "ignore").decode().replace(" ", "")[:24]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f'{generate_text(n, 9)} token = "{key(n, 40, "0123456789abcdef")}" {generate_text(-n, 9)}'
        for n in range(20)
    ]
    texts += [
        f"{generate_text(n, 9)} {long_word(n)} {generate_text(-n, 9)} {key(n, 16, string.digits)}."
        for n in range(200)
    ]
    return fit_secret_model(
        label_by_rules(
            with_colliding_columns(make_documents(spark, [*texts, *EDGE_CASE_TEXTS]))
        )
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 API_Key': 'abcd1234' x", [("assign", 13, 21)]),
        ("password=seven77 token\t=abcdefgh toKen=abcdefgh", []),
        ("secret=token=abcdefgh", [("assign", 7, 21)]),
        ("secret=token: abcdefgh", []),
        ("xAKIA" + "A" * 12 + " AKIA" + "A" * 11, [("access", 1, 17)]),
        (
            "a" * 31 + " " + "A" * 32 + " token:" + "0" * 32 + "g",
            [("assign", 71, 104), ("hex", 71, 103)],
        ),
    ],
)
def test_rules_match_expected_spans(text, expected):
    assert list(find_rule_spans([text])) == [expected]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pwd=Xk29fLq8 pwd=Xk29fLq 'Xk29fLq' Xk29fLq8Zr4T https://a.example/b",
            ["Xk29fLq8"],
        ),
        (
            """use "a!b'c#d$" or 'e%f^g&h*', not `i(j)k[l]`""",
            ["a!b'c#d$", "e%f^g&h*", "i(j)k[l]"],
        ),
        ('{"user":"me","pwd":"Xk2!fLq8"}', ["Xk2!fLq8"]),
        (
            "open(pwd => Xk2!fLq8), pwd: 'Zr4T#9wQ never closed",
            ["Xk2!fLq8", "Zr4T#9wQ"],
        ),
        ("u=me&pwd=Xk2!fLq8&v=1", ["me&pwd=Xk2!fLq8&v=1", "Xk2!fLq8"]),
        ('token="abcdefgh" token=abcdefgh, token=abcdefgh!Zr4', ["abcdefgh!Zr4"]),
    ],
)
def test_assigned_and_quoted_values_are_candidates(text, expected):
    assert [
        text[start:end]
        for start, end in find_candidates(text, *find_rule_spans([text]))
    ] == expected


def test_detects_short_and_punctuated_secrets_and_ignores_benign_values(spark, model):
    # These passwords are made up for the test.
    secrets = {
        "pwd={}": "Xk29fLq8Zr4T",
        'password: "{}"': "S3cr3t!Pa55w0rd#24",
        "try '{}' now": "q7#Vd2$x",
    }
    secrets["auth: {}"] = f"{key(1)}.{key(2)}"
    texts = [
        *(template.format(value) for template, value in secrets.items()),
        'date: 2024-03-15 mode="standard" to=lo@mi.org',
    ]
    findings = index_by_key(
        find_secrets(make_documents(spark, texts), model), "doc_id", "secrets"
    )
    detected_values = [
        [text[secret["start"] : secret["end"]] for secret in findings[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    assert detected_values == [*([value] for value in secrets.values()), []]


def test_harmless_patterns_match_identifiers_and_paths_but_not_keys():
    harmless = [
        "getElementById",
        "usr/lib/python/3/site",
        "MAX_RETRY_COUNT",
        "123e4567-e89b-12d3-a456-426614174000",
    ]
    assert all(map(is_harmless, harmless)) and not any(
        is_harmless(key(seed, 20)) for seed in range(500)
    )


def test_high_recall_and_low_false_positive_rate_on_unseen_values(model):
    def predict(make_value):
        excerpts = [
            Excerpt(
                f"{generate_text(n, 8)} ", make_value(n), f" {generate_text(-n, 3)}"
            )
            for n in range(1_000, 1_500)
        ]
        return model.judge(excerpts)[1]

    assert predict(key).mean() >= 0.95 and predict(long_word).mean() <= 0.01


def test_reports_both_model_and_rule_spans(spark, model):
    prefix = f"{generate_text(0, 100_000)} 😀 "
    text = f"{prefix}{key('bare', 130)} and {long_word(7)} with password: aaaaaaaa"
    documents_df = with_colliding_columns(
        make_documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, text)])
    )
    result = find_secrets(documents_df, model)
    findings = index_by_key(result, "doc_id", "secrets")
    spans = [
        (secret["kind"], secret["start"], secret["end"])
        for secret in findings.pop(None)
    ]
    assert spans == [
        ("learned", len(prefix), len(prefix) + 130),
        ("assign", len(text) - 8, len(text)),
    ]
    assert not any(findings.values())
    assert_colliding_columns_preserved(result)
    assert row_multiset(
        find_secrets(make_documents(spark, [(1, "a"), (1, "a")]), model), "doc_id"
    ) == {1: 2}


def test_learns_custom_format_from_labelled_findings(spark):
    rows = [
        (generate_text(n, 5), f"pin-{key(n, 14, string.digits)}", None, True)
        for n in range(400)
    ]
    rows += [
        (generate_text(n, 5), f"order-{key(n, 12, string.digits)}", "", False)
        for n in range(400)
    ]
    fitted_model = fit_secret_model(
        literal_rows(
            spark,
            [*rows, ("", None, "", True), (None, "x", None, None)],
            FINDINGS_SCHEMA,
        )
    )
    unseen_excerpts = [
        Excerpt("lo mi", value, "")
        for value in ("pin-55501234987654", "order-555012349876")
    ]
    assert fitted_model.judge(unseen_excerpts)[0].round().tolist() == [1, 0]


def test_training_uses_all_findings_and_is_order_independent(spark):
    rows = [(f"{generate_text(n, 5)} ", long_word(n), "", False) for n in range(6_000)]

    def fit_model(suffix, num_partitions):
        last_row = ("lo mi ", key("long", 600) + suffix, "", False)
        return fit_secret_model(
            literal_rows(spark, [*rows, last_row], FINDINGS_SCHEMA).repartition(
                num_partitions
            )
        )

    baseline = fit_model("a", 2)
    repartitioned = fit_model("a", 5)
    modified = fit_model("b", 2)
    assert (
        all(map(np.array_equal, baseline.network, repartitioned.network))
        and baseline.thresholds == repartitioned.thresholds
    )
    assert not np.array_equal(baseline.network.kernels, modified.network.kernels)
    assert (
        baseline.judge(
            [Excerpt(f"{generate_text(n, 8)} ", key(n), "") for n in range(500)]
        )[1].mean()
        >= 0.95
    )


def test_falls_back_to_rules_without_training_data(spark):
    empty_df = make_documents(spark, [])
    fitted_model = fit_secret_model(label_by_rules(empty_df))
    assert values(find_secrets(empty_df, fitted_model)) == []
    assert values(
        find_secrets(make_documents(spark, [f"{key(1)} token={key(2)}"]), fitted_model),
        "secrets.kind",
    ) == [["assign"]]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        *(weights.astype(float) for weights in CharNetwork.untrained(rng))
    )
    windows = rng.integers(256, size=(4, 80), dtype=np.uint8)
    labels = np.array([0.0, 1.0, 1.0, 0.0])

    def compute_loss():
        logits = network.forward(windows)[-1]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weights, gradient in zip(
        network, network.gradients(windows, labels), strict=True
    ):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-2
        )
