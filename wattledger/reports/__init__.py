"""Operations, finance and audit reports, implemented as DataFrame transformations.

Inputs are silver or gold tables unless a function states that it accepts raw rows.
"""
