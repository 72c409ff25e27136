"""The Yeo-Johnson power transform (Yeo and Johnson, Biometrika 2000)."""

import math

from churnkeel.functions.sql import literal


def signed_log(value: str) -> str:
    """Compute sign(x) * ln(1 + |x|). It preserves order, and Yeo-Johnson depends on x only through it."""
    return f"(signum({value}) * log1p(abs({value})))"


def signed_log_of(value: float) -> float:
    return math.copysign(math.log1p(abs(value)), value)


def yeo_johnson_from_log(log_value: str, power: str) -> str:
    """Compute Yeo-Johnson from a :func:`signed_log` value, with a power that may vary by row."""
    exponent = f"({power} - IF({log_value} < 0, 2, 0))"
    return (
        f"IF({exponent} = 0, {log_value}, expm1({exponent} * {log_value}) / {exponent})"
    )


def _box_cox_1p(magnitude: str, power: float) -> str:
    """Compute ((1 + magnitude)^power - 1) / power in a form that is numerically stable for powers near 0."""
    if power == 0:
        return f"log1p({magnitude})"
    return f"(expm1({literal(power)} * log1p({magnitude})) / {literal(power)})"


def yeo_johnson(value: str, power: float, never_negative: bool = False) -> str:
    """Apply Yeo-Johnson to a double. Preserves zero, sign and order; a power of 1 is the identity."""
    if power == 1:
        return value
    if never_negative:
        return _box_cox_1p(value, power)
    return f"IF({value} >= 0, {_box_cox_1p(value, power)}, -{_box_cox_1p(f'-({value})', 2 - power)})"


def yeo_johnson_with_origin(value: str, power: float, origin: float) -> str:
    """Apply Yeo-Johnson up to a shift and scale. The value's :func:`signed_log` must have the sign of ``origin``."""
    log_value, exponent = (
        (f"log1p({value})", power) if origin > 0 else (f"-log1p(-({value}))", power - 2)
    )
    shifted_log = f"({log_value} - {literal(origin)})"
    return (
        f"(expm1({literal(exponent)} * {shifted_log}) / {literal(exponent)})"
        if exponent
        else shifted_log
    )
