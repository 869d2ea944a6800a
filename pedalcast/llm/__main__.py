from pedalcast.llm.cli import main

main()
