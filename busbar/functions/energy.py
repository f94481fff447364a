"""SQL expressions for fuel, weather and demand features."""

from collections.abc import Iterable

from busbar.functions.numbers import fast_round

# Fuel codes for solar, wind, hydro and geothermal generation.
RENEWABLE_FUELS = ("SUN", "WND", "WAT", "GEO")
# Wind categories and their exclusive upper speed bounds; any other speed is 'strong'.
WIND_CLASSES = (("calm", 5), ("light", 15), ("moderate", 30))
# Radiation threshold (W/m^2) above which an hour is flagged as sunny.
SUNNY_RADIATION = 200
# Base temperature (Celsius) at which buildings need neither heating nor cooling.
COMFORT_TEMPERATURE = 18.0
# Ratio of demand to its trailing mean above which a reading is flagged as a spike.
SPIKE_RATIO = 1.3


def is_renewable(fuel: str) -> str:
    """Return 1 if the fuel code exactly matches a renewable code, else 0. The input is not normalized."""
    return f"IF({fuel} IN {RENEWABLE_FUELS}, 1, 0)"


def normalize_fuel(fuel: str) -> str:
    """Trim and uppercase the fuel code."""
    return f"upper(trim({fuel}))"


def renewable_pct(renewable: str, total: str) -> str:
    """Return renewable output as a percentage of the total, or 0 if the total is not positive."""
    return f"IF({total} > 0, {fast_round(f'try_divide({renewable}, {total}) * 100', 2)}, 0D)"


def wind_category(speed: str) -> str:
    """Bin a wind speed into a category from 'calm' to 'strong'."""
    when_clauses = " ".join(
        f"WHEN {speed} < {upper_bound} THEN '{label}'"
        for label, upper_bound in WIND_CLASSES
    )
    return f"CASE {when_clauses} ELSE 'strong' END"


def is_sunny(radiation: str) -> str:
    """Return 1 if radiation exceeds `SUNNY_RADIATION`, else 0."""
    return f"IF({radiation} > {SUNNY_RADIATION}, 1, 0)"


def temp_x_hour(temperature: str, hour: str) -> str:
    """Return the temperature-hour interaction term, since heat affects demand more in the evening than at night."""
    return fast_round(f"{temperature} * {hour}", 2)


def heating_degrees(temperature: str, base: float = COMFORT_TEMPERATURE) -> str:
    """Return degrees below the base temperature, or 0 if the temperature is higher or null."""
    return fast_round(f"greatest({base}D - {temperature}, 0D)", 2)


def cooling_degrees(temperature: str, base: float = COMFORT_TEMPERATURE) -> str:
    """Return degrees above the base temperature, or 0 if the temperature is lower or null."""
    return fast_round(f"greatest({temperature} - {base}D, 0D)", 2)


def wind_power_potential(speed: str) -> str:
    """Return wind speed cubed, which is proportional to available wind power."""
    return fast_round(f"pow({speed}, 3)", 2)


def effective_solar(cloud_cover: str, radiation: str) -> str:
    """Scale radiation by the clear-sky fraction."""
    return fast_round(f"(100 - {cloud_cover}) / 100 * {radiation}", 2)


def demand_log(demand: str) -> str:
    """Apply `log1p` to demand to put small and large regions on a comparable scale."""
    return fast_round(f"log1p({demand})", 4)


def demand_vs_roll_mean(demand: str, trailing_mean: str) -> str:
    """Return the ratio of demand to its trailing mean, or 1 if the mean is not positive."""
    return f"IF({trailing_mean} > 0, {fast_round(f'try_divide({demand}, {trailing_mean})', 4)}, 1D)"


def region_flags(region: str, codes: Iterable[str]) -> dict[str, str]:
    """One-hot encode the region as `region_<code>` columns. Unlisted regions are encoded as all zeros."""
    return {f"region_{code}": f"IF({region} = '{code}', 1, 0)" for code in codes}
