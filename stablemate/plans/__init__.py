"""Query plans that compose operators into the warehouse's models and reports."""
