from tillcast.cli import main
from tillcast.llm import queries

main(topics=[queries])
