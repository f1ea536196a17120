"""Common factors underlying the daily returns of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.models.profiles import ReturnProfiles
from fxlake.workspace import create_local_df

# Explained shares and weight differences below this are floating-point noise.
_NOISE_FLOOR = 1e-12


def compute_return_factors(stored_rates: DataFrame, num_factors: int = 3) -> DataFrame:
    """Return the profile matrix's leading right singular vectors and the share each explains.

    These are the eigenvectors of the Gram matrix, which has only one row and column per date and
    is summed on the executors in one pass. Each factor's largest-magnitude entry is made positive.
    """
    profiles = ReturnProfiles.of(stored_rates)
    num_days = len(profiles.days)
    gram = profiles.total(lambda block: block.T @ block).reshape(num_days, num_days)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor, (eigenvalue, vector) in enumerate(
        zip(eigenvalues[::-1][:num_factors], eigenvectors.T[::-1]), 1
    ):
        share = float(eigenvalue / gram.trace())
        if share > _NOISE_FLOOR:
            max_abs_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() - _NOISE_FLOOR
            )
            weights = vector * np.sign(vector[max_abs_index])
            rows += [
                (factor, *entry, share)
                for entry in zip(profiles.days.tolist(), weights)
            ]
    schema = "factor int, date int, weight double, share double"
    factors_df = create_local_df(stored_rates.sparkSession, rows, schema)
    return factors_df.withColumn("date", F.date_from_unix_date("date"))
