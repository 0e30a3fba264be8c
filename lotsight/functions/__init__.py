"""Column expressions shared by the jobs."""

from lotsight.functions.columns import (
    draw_int,
    epoch_millis,
    hex_id,
    iso_week_id,
    model_number,
    month_id,
    round_cents,
    seeded_uniform,
    text_to_epoch_millis,
    trim_ws,
)

__all__ = [
    "draw_int",
    "epoch_millis",
    "hex_id",
    "iso_week_id",
    "model_number",
    "month_id",
    "round_cents",
    "seeded_uniform",
    "text_to_epoch_millis",
    "trim_ws",
]
