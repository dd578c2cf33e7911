"""DataFrame -> DataFrame transformations of the seat-planning jobs."""

from seatplan.operators import admissions, audits, budget, cohorts, forecast, reshape

__all__ = ["admissions", "audits", "budget", "cohorts", "forecast", "reshape"]
