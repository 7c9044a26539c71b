"""Class name normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_name(name: Column) -> Column:
    """Normalize `name` to lowercase Unicode NFC, trimming and collapsing spaces."""

    # Spark has no built-in Unicode normalization. The UDF is nested so it is pickled by value.
    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return regexp_replace(trim(to_nfc_lowercase(name)), " +", " ")
