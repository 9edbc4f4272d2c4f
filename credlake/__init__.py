"""credlake: carbon-registry ingestion, unification and audit jobs on Spark.

Raw registry inputs (saved HTML pages, paged crawl captures, catalogue exports and
host-programme ledgers) are turned into unified project, issuance, methodology and
document tables, which feed search, roll-up and data-quality reports. Every job is a
lazy DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["RegistryModel"]


def __getattr__(name):
    if name == "RegistryModel":
        from credlake.plans.model import RegistryModel

        return RegistryModel
    raise AttributeError(name)
