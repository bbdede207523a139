"""End-to-end jobs that read inputs, chain operators, and write results and reports.

Each job takes an output directory and writes only to named subdirectories of it.
"""
