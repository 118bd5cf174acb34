from sparehouse.cli import main
from sparehouse.llm import jobs
from sparehouse.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
