"""Train a secret classifier on labelled findings and calibrate its thresholds to a target recall."""

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerworks.llm.batches import decode_texts
from tellerworks.llm.char_network import BODY, CharNetwork, Excerpt
from tellerworks.llm.learning import fit_temperature, sigmoid
from tellerworks.llm.secret_rules import MIN_VALUE_LENGTH
from tellerworks.plans.reuse import materialize

EXAMPLES_PER_SHARD = 4_000
TARGET_RECALL = 0.98
NUM_AUGMENTATIONS = 2_000
WARMUP_EPOCHS = 4
EPOCHS = 2
CALIBRATION_STRIDE = 4

# Quantize weights to integers before averaging so the result does not depend on summation order.
_WEIGHT_UNIT = 2**-24
_LOGIT_STEP = 2**-7
_EXAMPLE_SCHEMA = (
    "shard long, before string, value string, after string, is_secret boolean"
)

_BASE_62 = string.ascii_letters + string.digits
# Common alphabets for generated keys.
_KEY_ALPHABETS = (
    _BASE_62,
    _BASE_62 + "+/",
    _BASE_62 + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
)
_PASSWORD_ALPHABETS = (
    *_KEY_ALPHABETS,
    _BASE_62 + "!#$%&*@",
    _BASE_62 + "!#$%&*@^~?",
    _BASE_62 + string.punctuation,
)
_LEET_SUBSTITUTIONS = dict(
    zip("aeiost", ("4@", "3", "1!", "0", "5$", "7"), strict=True)
)
_VARIABLE_NAMES = ("pwd", "pass", "password", "key", "auth", "user", "name", "value")
_ASSIGNMENT_OPERATORS = ("=", " = ", ":", ": ", '": ')
_ASSIGNED_OR_QUOTED = re.compile(r"""(?:[:=]>?\s*|["'`])\Z""")

Example = tuple[Excerpt, bool]


@dataclass(frozen=True)
class SecretModel:
    """A network with its temperature and two thresholds: one for bare strings, one for assigned or quoted values."""

    network: CharNetwork
    temperature: float
    thresholds: tuple[float, float]

    def judge(self, excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
        """Return each excerpt's probability of being a secret and whether it meets the threshold for its context."""
        probabilities = sigmoid(self.network.logits(excerpts) / self.temperature)
        return probabilities, probabilities >= np.take(
            self.thresholds, _classify_contexts(excerpts)
        )


def fit_secret_model(
    findings: DataFrame,
    recall: float = TARGET_RECALL,
    shard_size: int = EXAMPLES_PER_SHARD,
    seed: int = 0,
) -> SecretModel:
    """Fit a model on findings with a `value`, its `before` and `after` context, and an `is_secret` label.

    Findings are deduplicated and hash-partitioned into shards of about `shard_size` rows (fewer for long values).
    Each shard is augmented with synthetic values in its real contexts, so the network generalizes to unseen key
    formats. Each epoch trains on the shards in parallel and averages the weights. A quarter of the values are held
    out, and all of them are used to fit the temperature and pick the highest thresholds that achieve `recall`.
    Only weights and counts are collected to the driver.

    Findings with a null value or label are ignored, and null context is treated as empty. With no findings, the
    model classifies nothing as a secret. Training is deterministic.
    """
    network = CharNetwork.untrained(np.random.default_rng(seed))
    valid_findings = findings.select(
        *Excerpt._fields, F.col("is_secret").cast("boolean")
    ).dropna(subset=["value", "is_secret"])
    context_cols = {name: F.coalesce(name, F.lit("")) for name in ("before", "after")}
    distinct_findings = materialize(valid_findings.withColumns(context_cols).distinct())
    num_windows = distinct_findings.agg(
        F.sum(F.floor(F.length("value") / BODY) + 1)
    ).first()[0]
    if not num_windows:
        return SecretModel(network, 1.0, (np.inf, np.inf))

    num_shards = -(-num_windows // shard_size)
    examples = materialize(_shard_and_augment(distinct_findings, num_shards, seed))
    is_holdout = F.crc32("value") % CALIBRATION_STRIDE == 0
    train_examples = examples.where(~is_holdout)
    # Warm up on one shard first: averaging only works if each filter learns the same feature on every shard.
    warmup_shard = train_examples.where(
        F.col("shard") == train_examples.agg(F.min("shard")).first()[0]
    )
    network = _train_and_average(network, warmup_shard, 1, WARMUP_EPOCHS, (seed, 1))
    for epoch in range(EPOCHS):
        network = _train_and_average(
            network, train_examples, num_shards, 1, (seed, epoch + 2)
        )
    return _calibrate(network, examples.where(is_holdout), num_shards, recall)


def _classify_contexts(excerpts: Sequence[Excerpt]) -> np.ndarray:
    return np.array(
        [
            _ASSIGNED_OR_QUOTED.search(excerpt.before) is not None
            for excerpt in excerpts
        ],
        np.intp,
    )


def _read(shard: pa.Table) -> tuple[list[Excerpt], np.ndarray]:
    """Return a shard's excerpts and labels, sorted so the result does not depend on input row order."""
    rows = shard.sort_by(
        [(name, "ascending") for name in (*Excerpt._fields, "is_secret")]
    )
    return (
        list(map(Excerpt, *(decode_texts(rows[name]) for name in Excerpt._fields))),
        rows["is_secret"].to_numpy(),
    )


def _shard_and_augment(findings: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each finding to a `shard` and add augmented examples to every shard."""

    def augment_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard_id = key[0].as_py()
        augmentations = _generate_augmentations(
            _read(shard)[0], np.random.default_rng((seed, 0, shard_id))
        )
        rows = [
            {"shard": shard_id, **excerpt._asdict(), "is_secret": label}
            for excerpt, label in augmentations
        ]
        return pa.concat_tables([shard, pa.Table.from_pylist(rows, shard.schema)])

    sharded = findings.select(
        F.pmod(F.xxhash64(*Excerpt._fields), F.lit(num_shards)).alias("shard"), "*"
    )
    return (
        sharded.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(augment_shard, _EXAMPLE_SCHEMA)
    )


def _train_and_average(
    initial_network: CharNetwork,
    examples: DataFrame,
    num_shards: int,
    epochs: int,
    seeds: tuple[int, int],
) -> CharNetwork:
    """Train a copy of `initial_network` on each shard and average the resulting weights."""

    def train_shard(key: tuple, shard: pa.Table) -> pa.Table:
        network = CharNetwork(*map(np.copy, initial_network))
        network.train(
            *_read(shard), epochs, np.random.default_rng((*seeds, key[0].as_py()))
        )
        quantized_weights = np.rint(
            np.concatenate(network, axis=None) / _WEIGHT_UNIT
        ).astype(np.int64)
        return pa.table(
            {"position": np.arange(len(quantized_weights)), "units": quantized_weights}
        )

    shard_weights = (
        examples.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "position long, units long")
    )
    mean_weights = shard_weights.groupBy("position").agg(
        (F.sum("units") / F.count("*") * _WEIGHT_UNIT).alias("weight")
    )
    weights = (
        mean_weights.toArrow()
        .sort_by("position")["weight"]
        .to_numpy()
        .astype(np.float32)
    )
    layers = np.split(
        weights, np.cumsum([layer.size for layer in initial_network])[:-1]
    )
    return CharNetwork(
        *(
            new.reshape(old.shape)
            for new, old in zip(layers, initial_network, strict=True)
        )
    )


def _calibrate(
    network: CharNetwork, examples: DataFrame, num_shards: int, recall: float
) -> SecretModel:
    """Fit the temperature and thresholds from a logit histogram. Logits are rounded down so `recall` is still met."""

    def score_shard(shard: pa.Table) -> pa.Table:
        excerpts, labels = _read(shard)
        logits = np.floor(network.logits(excerpts) / _LOGIT_STEP) * _LOGIT_STEP
        return pa.table(
            {
                "logit": logits,
                "is_secret": labels,
                "setting": _classify_contexts(excerpts),
            }
        )

    by_shard = examples.repartition(num_shards, "shard").groupBy("shard")
    scored = by_shard.applyInArrow(
        score_shard, "logit double, is_secret boolean, setting long"
    )
    histogram = scored.groupBy(scored.columns).count().toArrow()
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in scored.columns]
    )
    logits, labels, context_types, counts = (
        column.to_numpy() for column in sorted_histogram.columns
    )
    temperature = fit_temperature(logits, labels, counts)

    def compute_threshold(context_type: int) -> float:
        positive_mask = (
            labels & (context_types == context_type)
            if context_type in context_types[labels]
            else labels
        )
        cumulative_counts = counts[positive_mask].cumsum()
        max_false_negatives = int((1 - recall) * (cumulative_counts[-1] - 1))
        return float(
            sigmoid(
                logits[positive_mask][cumulative_counts > max_false_negatives][0]
                / temperature
            )
        )

    return SecretModel(
        network, temperature, (compute_threshold(0), compute_threshold(1))
    )


def _generate_augmentations(
    excerpts: list[Excerpt], rng: np.random.Generator
) -> Iterator[Example]:
    """Yield positive and negative examples by inserting a random key and a benign lookalike into real contexts.

    An equal number of pairs use an assignment or quoted context, with a random password and a benign value.
    """
    words = [
        word
        for excerpt in excerpts
        for word in re.findall("[a-z]{3,10}", excerpt.before.lower())
    ] or ["name"]
    for index in rng.integers(len(excerpts), size=NUM_AUGMENTATIONS):
        yield excerpts[index]._replace(value=_random_key(rng)), True
        yield excerpts[index]._replace(value=_random_key_lookalike(words, rng)), False
    for index in rng.integers(len(excerpts), size=NUM_AUGMENTATIONS):
        context = _add_assignment_or_quotes(excerpts[index], words, rng)
        yield context._replace(value=_random_password(words, rng)), True
        yield context._replace(value=_random_benign_value(words, rng)), False


def _add_assignment_or_quotes(
    excerpt: Excerpt, words: list[str], rng: np.random.Generator
) -> Excerpt:
    name = _random_choice(_random_choice((_VARIABLE_NAMES, words), rng), rng)
    quote = _random_choice(("", "", "", '"', '"', "'", "`"), rng)
    operator = _random_choice(
        (*_ASSIGNMENT_OPERATORS, " ", " ") if quote else _ASSIGNMENT_OPERATORS, rng
    )
    before = _random_choice((f"{excerpt.before} ", f"{excerpt.before}\n", ""), rng)
    after = _random_choice((excerpt.after, ""), rng)
    return excerpt._replace(
        before=before + name + operator + quote, after=quote + after
    )


def _random_password(words: list[str], rng: np.random.Generator) -> str:
    """Generate a password from random characters or from words with leetspeak substitutions."""
    if rng.random() < 0.7:
        return _random_string(
            _random_choice(_PASSWORD_ALPHABETS, rng),
            rng.integers(MIN_VALUE_LENGTH, 21),
            rng,
        )
    phrase = "".join(
        _random_choice(words, rng).title() + _random_string("!#$%&*@", 1, rng)
        for _ in range(rng.integers(1, 3))
    )
    leet_chars = (
        _random_choice(_LEET_SUBSTITUTIONS.get(letter, "") + letter, rng)
        for letter in phrase
    )
    return "".join(leet_chars) + _random_string(
        string.digits, max(MIN_VALUE_LENGTH - len(phrase), 2), rng
    )


def _random_benign_value(words: list[str], rng: np.random.Generator) -> str:
    first = _random_choice(words, rng)
    second = _random_choice(words, rng)
    year, month, day, small_int, large_int = rng.integers(
        (1990, 1, 1, 0, 10**7), (2040, 13, 29, 256, 10**12)
    )
    suffix = _random_choice(("com", "org", "net", "txt", "json", "html"), rng)
    candidates = (
        first + second + _random_choice(("", "", "!", "?", ":", "."), rng),
        (first + second).title(),
        first + _random_string("éüñß", 1, rng) + second,
        first + second.title(),
        first + _random_string("_-./", 1, rng) + second,
        f"{first}_{second}".upper(),
        f"{first}.{second}@{_random_choice(words, rng)}.{suffix}",
        f"{first}{small_int}@{second}.{suffix}",
        f"https://{first}.{suffix}/{second}",
        f"/{first}/{second}.{suffix}",
        f"{first}({second}",
        f"{_random_choice((first, first.title(), first.upper()), rng)}-{month}.{day % 10}",
        f"{year}-{month:02}-{day:02}",
        f"{month:02}:{day:02}:{small_int % 60:02}",
        f"{small_int}.{year % 256}.{month}.{day}",
        f"+{month}-{small_int:03}-{year}",
        str(large_int),
        _random_key_lookalike(words, rng),
    )
    return _random_choice(candidates, rng)


def _random_key(rng: np.random.Generator) -> str:
    prefix = _random_string(
        string.ascii_lowercase, rng.integers(2, 5), rng
    ) + _random_string("_-", 1, rng)
    body = _random_string(rng.choice(_KEY_ALPHABETS), rng.integers(16, 56), rng)
    return prefix + body if rng.random() < 0.3 else body


def _random_key_lookalike(words: list[str], rng: np.random.Generator) -> str:
    parts = [
        words[index] for index in rng.integers(len(words), size=rng.integers(3, 7))
    ]
    separator = _random_string("_-/", 1, rng)
    number = _random_string(string.digits, rng.integers(1, 9), rng)
    candidates = (
        str(uuid.UUID(bytes=rng.bytes(16))),
        _random_string(string.digits, rng.integers(16, 25), rng),
        "".join(parts),
        "".join(parts).upper(),
        "".join(part.title() for part in parts),
        separator.join(parts).upper(),
        separator.join(rng.permutation([*parts, number])),
    )
    return candidates[rng.integers(len(candidates))]


def _random_choice(options: Sequence, rng: np.random.Generator):
    return options[rng.integers(len(options))]


def _random_string(alphabet: str, length: int, rng: np.random.Generator) -> str:
    return "".join(
        alphabet[index] for index in rng.integers(len(alphabet), size=length)
    )
