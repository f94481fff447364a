"""SQL expressions for parsing and rounding numbers."""

DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on zero times infinity being NaN."""
    return f"nanvl(({value}) * 0D + ({value}), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string (optional sign, exponent and padding) as a finite double, or null if invalid."""
    return f"IF({text} RLIKE r'{DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def fast_round(value: str, decimals: int) -> str:
    """Round a double exactly as `round(value, decimals)` does, at a fraction of the cost.

    Spark rounds every double via its decimal string representation. That only matters near a tie, so all
    other values are rounded arithmetically.
    """
    rounded = f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"
    use_fast_path = f"abs(({value}) - {rounded}) < 0.499e-{decimals} AND abs({rounded}) < 1e{12 - decimals}"
    return f"IF({use_fast_path}, {rounded}, round({value}, {decimals}))"


def split_decimal(value: str) -> tuple[str, str]:
    """Split a value into units and billionths. Both are integer-valued, so their sums are order-independent."""
    return f"rint({value})", f"rint(({value} - rint({value})) * 1e9)"


def join_decimal(units: str, billionths: str) -> str:
    """Combine summed `split_decimal` parts into the nearest double. Exact while the billionths fit in 53 bits."""
    return f"IF(abs({units}) < 9e6, ({units} * 1e9 + {billionths}) / 1e9, {units} + {billionths} / 1e9)"


def exact_mean(value: str, decimals: int) -> str:
    """Build a mean aggregate for values with two decimal places, rounded half-up using integer arithmetic.

    Unlike a floating-point mean, ties round the same way regardless of row order. Falls back to the
    floating-point mean if any value overflows `DECIMAL(18, 2)`.
    """
    decimal_value = f"try_cast({value} AS DECIMAL(18, 2))"
    total = f"sum({decimal_value})"
    count = f"count({value})"
    scale = 10**decimals
    scaled_abs_mean = (
        f"(abs({total}) * {2 * scale} + {count}) DIV nullif(2 * {count}, 0)"
    )
    rounded_mean = f"sign({total}) * ({scaled_abs_mean}) / {scale} + 0D"
    return f"IF(count({decimal_value}) = {count}, {rounded_mean}, round(avg({value}), {decimals}))"
