"""Shop analyses implemented as DataFrame transformations.

Unless documented otherwise, ``actions`` refers to the typed rows returned by
:func:`shoptrail.analysis.actions.get_valid_actions` and stored in the warehouse.
"""
