"""The service's jobs as DataFrame plans, grouped by stage.

``ingest`` decodes raw logs, ``curation`` turns rankings into scheduled
requests, ``commands`` turns chat into manual and override requests,
``publishing`` decides requests against the ledger, ``cards`` builds the
outbox, ``alerts`` handles the notification poll log and ``reports`` holds
the operating reports. ``service`` wires one dataset's plans together and
``jobs`` exposes each job as a function of (spark, dataset folder).
"""
