"""Thresholds, weights and tuning knobs of the safety job, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

# Unsafe-driving event names, in the column order of every report table.
EVENTS = ("OverSpeed", "Idle", "HighRPM", "Harsh_Accel", "Harsh_Brake")

# Report column name of each event's count.
COUNT_COLUMNS = tuple(f"{e}_Count" for e in EVENTS)

# Kilometres per hour to metres per second.
KMH_TO_MPS = 1000.0 / 3600.0


@dataclass(frozen=True)
class SafetyConfig:
    """Every constant of the safety job.

    Thresholds are strict: a speed of exactly 80 km/h is not overspeed and an
    acceleration of exactly 2.5 m/s² is not harsh.
    """

    overspeed_kmh: float = 80.0
    idle_kmh: float = 5.0
    high_rpm: float = 4000.0
    harsh_accel_mps2: float = 2.5
    harsh_brake_mps2: float = -2.5

    # Penalty weight per event rate, listed in the order the score sums them.
    penalty_weights: tuple[tuple[str, float], ...] = (
        ("OverSpeed", 3.0),
        ("Harsh_Accel", 4.0),
        ("Harsh_Brake", 4.5),
        ("HighRPM", 2.0),
        ("Idle", 0.8),
    )
    score_base: float = 100.0
    score_scale: float = 20.0

    # k-means settings: risk buckets over scores, driving patterns over readings.
    risk_k: int = 3
    driving_k: int = 4
    seed: int = 42
    restarts: int = 10
    max_iter: int = 1000
    anomaly_distance: float = 4.0

    # Width of the time buckets that split one vehicle's history into
    # independently sorted pieces (see operators.sequence).  Bounds the rows
    # one task sorts for a hot vehicle to (its rows per bucket).
    sequence_bucket_seconds: int = 900
    # Buckets with more rows are cut further in jobs that measure the table first.
    sequence_piece_rows: int = 5_000_000

    # Trips end after a gap longer than this.
    trip_gap_seconds: int = 600
    # Distance estimates ignore gaps longer than this.
    distance_max_gap_seconds: int = 60

    def weight(self, event: str) -> float:
        return dict(self.penalty_weights)[event]


DEFAULT_CONFIG = SafetyConfig()
