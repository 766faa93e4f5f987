"""balancete: load quarterly accounting statements of health-plan operators
into typed tables and rank spending per account category, on Spark."""

__version__ = "0.1.0"
