"""``python -m spillway <job> ...``: run one ingest job (see spillway.plans.cli)."""

from spillway.plans.cli import run

if __name__ == "__main__":
    run()
