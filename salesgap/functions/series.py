"""SQL expressions over a product's weekly time series, stored as an array with one value per Sunday."""

from salesgap.functions.dates import add_weeks, weeks_between

_WEEKS_PER_YEAR = 52


def fill_gaps(points: str, first_sunday: str, num_weeks: str) -> str:
    """Resample sorted ``(period, sales)`` points to one value for each of ``num_weeks`` Sundays.

    Gaps between points are linearly interpolated. The last point is forward-filled to the end,
    and weeks before the first point stay null.
    """
    end = add_weeks(first_sunday, num_weeks)
    leading_nulls = weeks_between(
        first_sunday, f"coalesce(get({points}, 0).period, {end})"
    )
    span = weeks_between("point.period", f"coalesce(following.period, {end})")
    return f"""concat(
        array_repeat(CAST(NULL AS DOUBLE), {leading_nulls}),
        flatten(zip_with({points}, slice({points}, 2, size({points})), (point, following) ->
            CASE WHEN following IS NULL OR {span} = 1 THEN array_repeat(point.sales, {span})
                 ELSE transform(sequence(0, {span} - 1),
                                offset -> (following.sales - point.sales) / {span} * offset + point.sales)
            END)))"""


def last_values(values: str, count: int) -> str:
    """Return the last ``count`` values, or all of them if there are fewer."""
    return f"slice({values}, greatest(size({values}) - {count} + 1, 1), {count})"


def mean_of_last(values: str, count: int) -> str:
    """Return the mean of ``last_values``, or null if any of them is null."""
    window_sum = (
        f"aggregate({last_values(values, count)}, 0D, (total, value) -> total + value)"
    )
    return f"{window_sum} / least(size({values}), {count})"


def _forecast_steps(values: str, steps: str, window: int) -> str:
    extended = f"""aggregate(sequence(1, {steps}), {last_values(values, window)},
                             (known, step) -> array_append(known, {mean_of_last("known", window)}))"""
    return f"slice({extended}, -({steps}), {steps})"


def moving_average_forecast(history: str, steps: str, window: int) -> str:
    """Forecast ``steps`` values, each the mean of the previous ``window`` values, including earlier forecasts.

    Appending copies the array, so the forecast is computed in one-year chunks. This keeps the cost low
    even if a mistyped date produces a horizon of centuries.
    """
    year_forecast = _forecast_steps(
        "so_far", f"least({_WEEKS_PER_YEAR}, {steps} - done)", window
    )
    extended = f"""aggregate(sequence(0, {steps} - 1, {_WEEKS_PER_YEAR}), {last_values(history, window)},
                             (so_far, done) -> concat(so_far, {year_forecast}))"""
    return f"slice({extended}, -({steps}), {steps})"


def forecast_horizon(last_sunday: str, as_of: str, min_weeks: int) -> str:
    """Return the weeks needed to forecast past ``as_of``, at least ``min_weeks``; null if there is no series."""
    required_weeks = f"{weeks_between(last_sunday, as_of)} + 1"
    return f"CASE WHEN {last_sunday} IS NOT NULL THEN greatest({min_weeks}, {required_weeks}) END"
