"""Column -> Column building blocks: parsing, cleaning, calendar, lookups and pricing.

Modules: ``numbers`` (text to number), ``text`` (codes and labels), ``dates``
(calendar and time), ``lookups`` (rates, regions, currencies) and ``pricing``.
"""
