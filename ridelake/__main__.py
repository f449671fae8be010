"""``spark-submit ridelake/__main__.py --input-dir ... --output-dir ... --zones-file ... --load-all``

Runs the ingestion job; any error ends the run with a non-zero exit status.
"""

import sys

from ridelake.plans.ingest import main

if __name__ == "__main__":
    sys.exit(main())
