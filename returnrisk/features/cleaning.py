"""Apply a cleaning policy to a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.config import CleaningPolicy
from returnrisk.functions.dates import parse_date
from returnrisk.functions.numbers import nan_to_null
from returnrisk.functions.places import pad_pin
from returnrisk.operators.quantiles import medians

UNKNOWN = "unknown"


def clean_table(
    df: DataFrame, policy: CleaningPolicy, mark_filled: bool = False
) -> DataFrame:
    """Parse dates and pad PINs, then drop or impute missing values according to the policy.

    Unparseable dates and NaN count as missing. Medians are computed after dropping rows. With
    ``mark_filled``, a ``<column>_missing`` indicator marks the median-imputed values.
    """

    def get_columns_for(strategy: str) -> list[str]:
        return [name for name in df.columns if policy.gaps.get(name) == strategy]

    dates = {
        name: parse_date(F.col(name))
        for name in df.columns
        if name in policy.date_columns
    }
    pins = {
        name: pad_pin(F.col(name)) for name in df.columns if name in policy.pin_columns
    }
    valid_df = (
        nan_to_null(df).withColumns(dates | pins).dropna(subset=get_columns_for("drop"))
    )

    median_columns = get_columns_for("median")
    fill_values = medians(valid_df, median_columns) if median_columns else {}
    fill_values |= dict.fromkeys(get_columns_for("unknown"), UNKNOWN)
    column_exprs = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    if mark_filled:
        column_exprs |= {
            f"{name}_missing": F.col(name).isNull() for name in median_columns
        }
    return valid_df.withColumns(column_exprs)
