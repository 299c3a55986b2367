"""Statistical tests for whether a string is uniformly random over its encoding's alphabet."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Common alphabets for keys and tokens, smallest first.
ENCODINGS = {
    "decimal": digits,
    "base16": digits + "abcdef",
    "base16upper": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "capitals": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Per-symbol counts are too sparse in short strings, so uniformity is also tested on character
# classes, where prose and identifiers are far from uniform.
_MOST_COMMON_LETTERS = "etaoinsr"


def _symbol_class(symbol: str) -> tuple[bool, ...]:
    is_common = symbol.lower() in _MOST_COMMON_LETTERS
    return symbol.isdigit(), symbol.isupper(), symbol.islower(), is_common


_SYMBOL_CLASSES = {
    symbol: _symbol_class(symbol) for symbol in "".join(ENCODINGS.values())
}
_CLASS_SIZES = {
    name: Counter(map(_symbol_class, symbols)) for name, symbols in ENCODINGS.items()
}
_SYMBOL_VALUES = {
    name: {s: i for i, s in enumerate(symbols)} for name, symbols in ENCODINGS.items()
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of the randomness tests using Fisher's method.

    The result is approximately uniform for random strings and close to 0 otherwise.
    """
    alphabet_size = len(ENCODINGS[encoding])
    centred_values = [
        value - (alphabet_size - 1) / 2
        for value in map(_SYMBOL_VALUES[encoding].get, token)
    ]
    p_values = (
        symbol_uniformity_test(token, alphabet_size),
        class_uniformity_test(token, encoding),
        runs_test(centred_values),
        serial_correlation_test(centred_values, alphabet_size),
    )
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def symbol_uniformity_test(token: str, alphabet_size: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all symbols are equally likely."""
    sum_squares = sum(count * count for count in Counter(token).values())
    return chi_squared_tail(
        alphabet_size * sum_squares / len(token) - len(token), alphabet_size - 1
    )


def class_uniformity_test(token: str, encoding: str) -> float:
    """Return the chi-squared uniformity p-value with symbols grouped into character classes."""
    class_sizes = _CLASS_SIZES[encoding]
    expected_per_symbol = len(token) / len(ENCODINGS[encoding])
    observed = Counter(map(_SYMBOL_CLASSES.get, token))
    sum_squares = sum(
        count * count / (class_sizes[symbol_class] * expected_per_symbol)
        for symbol_class, count in observed.items()
    )
    return chi_squared_tail(sum_squares - len(token), len(class_sizes) - 1)


def runs_test(centred_values: list[float]) -> float:
    """Return the two-sided p-value for the number of runs above and below the alphabet midpoint."""
    n_pairs = len(centred_values) - 1
    sign_changes = sum(a * b < 0 for a, b in pairwise(centred_values))
    return math.erfc(abs(2 * sign_changes - n_pairs) / math.sqrt(2 * n_pairs))


def serial_correlation_test(centred_values: list[float], alphabet_size: int) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation of the symbol values."""
    variance = (alphabet_size**2 - 1) / 12
    sum_products = sum(a * b for a, b in pairwise(centred_values))
    return math.erfc(
        abs(sum_products) / variance / math.sqrt(2 * (len(centred_values) - 1))
    )


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Compute the chi-squared survival function, P(X > statistic)."""
    if statistic <= 0 or degrees_of_freedom == 0:
        return 1.0
    half_statistic = statistic / 2
    shape = degrees_of_freedom % 2 / 2
    tail = math.erfc(math.sqrt(half_statistic)) if shape else 0.0
    term = math.exp(
        shape * math.log(half_statistic) - half_statistic - math.lgamma(shape + 1)
    )
    for step in range(1, degrees_of_freedom // 2 + 1):
        tail += term
        term *= half_statistic / (shape + step)
    return min(tail, 1.0)
