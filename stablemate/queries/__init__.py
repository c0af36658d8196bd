"""Ready-made queries. Each takes a session and a folder of source tables or a lake, and returns a DataFrame.

Queries never change that folder; those that run a job do so on a temporary lake. Beside most of them
lies a ``.sql`` file that states the same result in plain SQL, which the tests compare them with.
"""

from datetime import date

# What these queries take for today unless told otherwise, so that their results can be reproduced.
AS_OF = date(2026, 9, 14)
