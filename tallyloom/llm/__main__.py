from tallyloom.catalog import discover_jobs
from tallyloom.cli import main
from tallyloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
