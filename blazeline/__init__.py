"""blazeline: wildfire incident status reports harmonized with Spark DataFrame plans.

``blazeline.jobs`` holds one runnable job per query, ``blazeline.plans`` the layout
pipelines they compose, and ``functions``, ``operators``, ``sources`` and
``streaming`` the reusable pieces.
"""

__version__ = "0.1.0"
